"""Spatial analysis: grids, places, neighbours and clusters."""
