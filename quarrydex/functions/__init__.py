"""Column expressions shared by the operators: text cutting, scoring and query-text handling."""
