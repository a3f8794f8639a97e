"""Column expressions and Arrow UDFs shared by the operators."""
