"""Column expressions. They run in the JVM unless their module documents otherwise."""
