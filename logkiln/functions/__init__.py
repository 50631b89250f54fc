"""Column expressions shared by the operators: parsing, pairs, tokens, time."""
