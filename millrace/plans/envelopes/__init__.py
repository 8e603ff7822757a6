"""Load JSON exports whose records have schemaless ``fields`` into flat tables."""
