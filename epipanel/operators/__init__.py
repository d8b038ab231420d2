"""Domain-independent DataFrame operators: reshaping, gap filling, ranking and joins."""
