"""Column expression helpers. String arguments are Spark SQL expressions, usually just column names."""
