"""Daily prices from a tick feed, and a next-day forecasting model for each traded series."""
