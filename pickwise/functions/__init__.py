"""Column expressions: baskets, outcomes, item tags and in-row combinations."""
