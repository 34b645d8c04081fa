"""Source table schemas and readers for the shop's Parquet exports and CSV deliveries."""
