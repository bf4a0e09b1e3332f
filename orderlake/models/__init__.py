"""Statistical models fitted to the order data."""
