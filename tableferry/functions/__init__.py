"""Column expressions and SQL predicates, all evaluated inside the JVM."""
