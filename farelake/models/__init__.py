"""Fitted models: tariffs, predictions, forecasts, clusters and anomaly scores."""
