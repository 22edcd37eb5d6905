"""Data quality checks for database constraints that bulk copies and extracts bypass."""
