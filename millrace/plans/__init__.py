"""Queries over the two configuration tables: scheduling, load order and validation."""
