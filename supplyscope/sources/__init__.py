"""Reading and writing the procurement tables."""
