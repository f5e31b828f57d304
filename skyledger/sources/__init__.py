"""Readers and writers for source tables, external formats and results."""
