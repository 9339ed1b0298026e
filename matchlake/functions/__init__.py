"""Column expressions shared by the operators: snapshot names and JSON typing."""
