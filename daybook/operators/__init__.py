"""Generic operators with no profile-specific logic. Each maps DataFrames to a DataFrame."""
