"""Reusable DataFrame operators for loads, plans and reports."""
