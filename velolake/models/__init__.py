"""Forecasting and other models trained on station history."""
