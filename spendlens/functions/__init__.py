"""Column expressions shared by the operators: money rounding, calendar fields, text and parsing."""
