"""Data quality checks: layer validation, late ticks, feed outages and bad quotes."""
