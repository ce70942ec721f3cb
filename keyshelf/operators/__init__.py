"""Table-level operators: keyed tables, sorted key files, lookups, views and statistics."""
