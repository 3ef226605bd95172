"""Column expressions that use Spark built-in functions to benefit from code generation."""
