"""Reading tables, landing files and replayed streams."""
