"""Sources: store tables, SQL statements and external databases."""
