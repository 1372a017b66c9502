"""Analysis of stored alerts and of the alert rule itself."""
