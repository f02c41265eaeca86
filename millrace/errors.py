"""Exceptions for rejected loads. Each is raised before the target is modified."""

from collections.abc import Sequence


class LoadError(Exception):
    """Base class for errors that prevent a load from running as requested."""


class ConfigurationError(LoadError):
    """A required setting is missing or invalid."""


class MissingTableError(LoadError):
    """A table that the load reads does not exist."""


class CorruptTableError(LoadError):
    """Files referenced by a table's catalog entry are missing. The table must be repaired manually."""


class AmbiguousMergeError(LoadError):
    """Multiple source rows would update the same target row."""


class SchemaMismatchError(LoadError):
    """The incoming data would change the target schema. ``columns`` lists the mismatched columns."""

    def __init__(self, columns: Sequence[str], message: str):
        super().__init__(message)
        self.columns = tuple(columns)
