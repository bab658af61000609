"""Column expressions for data cleansing, using only Spark built-ins (no Python UDFs)."""
