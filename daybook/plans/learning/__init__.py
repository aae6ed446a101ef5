"""Models that impute missing or stale profile values."""
