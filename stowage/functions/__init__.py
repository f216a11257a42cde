"""Column expressions for names, numbers, times and report formatting. All of them run in the JVM."""
