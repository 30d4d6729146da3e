"""Column expressions.

Each function takes column names (or SQL expression strings) and returns a built-in Spark expression, so
execution stays in the JVM.
"""
