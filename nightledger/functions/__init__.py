"""Column expressions for dates, text and payments. All run inside Spark's generated code."""
