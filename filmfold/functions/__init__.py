"""Column expressions shared by the operators: JSON typing, coercion, text and hashing."""
