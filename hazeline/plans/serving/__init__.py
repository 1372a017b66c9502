"""Serving-layer exports for the dashboard, map and results report."""
