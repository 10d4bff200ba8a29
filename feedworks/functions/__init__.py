"""Column expressions. Each function takes and returns a ``pyspark.sql.Column``."""
