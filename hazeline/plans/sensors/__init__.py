"""Per-sensor time series, exposure and health metrics."""
