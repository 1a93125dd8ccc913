"""Daily returns, volatility and trend metrics, and the clusters derived from them."""
