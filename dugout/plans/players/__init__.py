"""Player scores and prices, shared by all leagues in a season."""
