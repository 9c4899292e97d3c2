"""Column expressions that clean and convert values. All of them run inside the JVM."""
