"""Relational building blocks over the history tables."""
