"""Reports on user transitions between study statuses."""
