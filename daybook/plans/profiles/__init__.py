"""Reports on profile contents and editing behaviour."""
