"""Column expressions shared by the operators: JSON, keys, text and time."""
