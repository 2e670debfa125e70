"""Readers and writers for input tables, league CSV, cup JSON and warehouse tables."""
