"""Model-based alternatives to a fixed alert threshold: forecasts, clusters and anomaly scores."""
