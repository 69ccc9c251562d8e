"""Jobs that derive columns from a single table or clean it."""
