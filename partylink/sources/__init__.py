"""Schemas, readers and writers for party lists and their side tables."""
