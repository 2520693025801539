"""Column expressions for text, codes, money, dates, JSON and sheet rows. All run in the JVM."""
