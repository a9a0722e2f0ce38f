"""Column expressions for dates, money, names and arrays; all run inside the JVM."""
