"""Column expressions: splitting and cleaning list-valued text, whole percentages."""
