"""Accountability business logic: DataFrame transformations that do not write tables or exports."""
