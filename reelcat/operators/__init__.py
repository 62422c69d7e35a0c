"""Relational building blocks: deduplication, ids and lookups, quality checks."""
