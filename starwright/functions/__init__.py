"""Column-level cleansing functions, built from Spark's native expressions."""
