"""Column expressions shared by the operators: dates, exact rounding, ratios, measures."""
