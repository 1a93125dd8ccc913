"""Clustering and forecasting jobs that learn from historical data instead of using fixed rules."""
