"""Audited, restartable loads and configuration-driven runs for the raw and bronze layers."""
