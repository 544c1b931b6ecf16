"""Column expressions shared by the operators: maths, London dates and report text."""
