"""Column expressions based on Spark's built-in functions.

Each helper takes column names or SQL expressions as strings, as ``selectExpr`` does.
"""
