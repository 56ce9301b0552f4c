"""Column expressions for dates, numbers, object keys and JSON. All of them run inside the JVM."""
