"""Data quality checks for the store, the polling process and the hourly time series."""
