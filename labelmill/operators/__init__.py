"""Operators that take and return DataFrames and never reference a table by name."""
