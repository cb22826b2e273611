"""Column functions built entirely from native Spark expressions, so evaluation stays in the JVM."""
