"""Machine learning models trained on sales data and column metadata."""
