"""Parallel time series forecasting with one model per series."""
