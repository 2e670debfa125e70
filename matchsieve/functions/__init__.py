"""Builders for row-level Spark SQL expressions that take and return SQL strings."""
