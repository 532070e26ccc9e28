"""Spatial analysis of the station network: heatmaps, neighbourhoods and commuter flows."""
