"""Trend analysis, maintenance and audits of the stored readings."""
