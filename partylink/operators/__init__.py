"""Reusable DataFrame operators for record linkage."""
