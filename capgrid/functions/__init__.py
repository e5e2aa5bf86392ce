"""Column expressions and Python helpers shared by the operators."""
