"""Jobs that evaluate models on held-out data."""
