"""Load history reports built from the audit table and the target tables' version histories."""
