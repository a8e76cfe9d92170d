"""Column functions: parsing of feed text and small statistical helpers."""
