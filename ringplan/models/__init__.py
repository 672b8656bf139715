"""Features and forecasting models for multiple daily time series."""
