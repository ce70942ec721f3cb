"""Column expressions shared by the operators: key order, range routing,
change-log rules, CSV line checks and store type mapping."""
