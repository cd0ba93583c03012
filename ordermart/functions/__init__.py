"""Column expressions shared by the models (amounts, rates, buckets, tiers)."""
