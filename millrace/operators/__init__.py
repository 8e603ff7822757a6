"""Domain-agnostic DataFrame transformations."""
