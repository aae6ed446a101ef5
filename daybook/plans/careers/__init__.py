"""Career projections based on reported residency years."""
