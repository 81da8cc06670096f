"""Column expressions that operate on a single URL, path, line or file. All run in the JVM."""
