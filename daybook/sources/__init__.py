"""Reading the input tables and storing results."""
