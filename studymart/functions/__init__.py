"""Column expressions composed from Spark built-in functions, so they benefit from code generation."""
