"""Models trained on historical sales data."""
