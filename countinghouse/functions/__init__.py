"""Column expressions for cases where Spark's built-in functions lack the required semantics."""
