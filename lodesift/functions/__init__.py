"""Row-level column expressions for text, numbers and item arrays."""
