"""Column functions that accept columns or column names and return native Spark expressions."""
