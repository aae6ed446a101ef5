"""Jobs that persist tables and keep them up to date. Every job is idempotent and restartable."""
