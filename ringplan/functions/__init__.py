"""Column expressions: each takes and returns columns and stays inside generated JVM code."""
