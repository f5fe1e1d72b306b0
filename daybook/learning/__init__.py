"""Models trained across all books: category suggestions, spending forecasts and peer groups."""
