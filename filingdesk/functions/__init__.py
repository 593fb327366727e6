"""Column expressions shared by the operators: text handling, clocks and data-quality rules."""
