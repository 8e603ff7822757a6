"""Writers for files, catalog tables and relational databases. They never delete existing data."""
