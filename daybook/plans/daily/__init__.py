"""The four tables at user-day grain, and a single-day snapshot."""
