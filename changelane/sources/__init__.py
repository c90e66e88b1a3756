"""Readers for the tables the jobs consume, and the shared CSV exchange format."""
