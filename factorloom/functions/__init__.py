"""Column expressions. Arguments are column names or SQL expressions, and everything runs in the JVM."""
