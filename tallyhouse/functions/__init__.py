"""Column expressions for money, dates, text, JSON and typed literals. All run inside the JVM."""
