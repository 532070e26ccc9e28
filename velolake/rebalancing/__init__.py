"""Bike rebalancing: outcomes of past truck visits, and transfer and route planning."""
