"""Data sources: tables, databases, and landing zone files and archives."""
