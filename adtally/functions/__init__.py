"""Column expressions for report text, names, numbers and measures. All run inside the JVM."""
