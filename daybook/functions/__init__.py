"""Column expressions built from native Spark functions, all evaluated in the JVM."""
