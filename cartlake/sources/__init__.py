"""Readers and writers for source tables, topics, and tables with atomic commits."""
