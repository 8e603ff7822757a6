"""A relational planets table loaded from CSV files and column-oriented JSON POST requests."""
