"""Errors that callers are expected to handle."""


class LoadRejectedError(Exception):
    """Raised when rows violate a constraint of the target table. The table is left unchanged."""


class SchemaMismatchError(ValueError):
    """Raised when a required column is missing, an input column is unknown, or column names are duplicated."""


class DatabaseError(Exception):
    """Raised when a live database operation fails. The message contains no addresses or credentials."""
