"""Aggregations, searches and statistical tests over processed and scored matches."""
