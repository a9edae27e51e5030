"""Column expressions for time, money and keys. All of them run inside the JVM."""
