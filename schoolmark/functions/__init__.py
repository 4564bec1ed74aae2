"""Column expressions. They use built-in functions only, so they run in the JVM.

Functions decorated with `accepts_column_name` take either a Column or a column name as their first argument.
"""
