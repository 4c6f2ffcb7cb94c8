"""Column expressions shared by the operators: exact rounding, time parts, trip measures."""
