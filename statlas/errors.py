"""Exceptions for missing or invalid inputs."""


class MissingInputError(LookupError):
    """Raised when a required input table does not exist."""


class MissingColumnError(LookupError):
    """Raised when a table is missing a required column."""


class TooManyRowsError(ValueError):
    """Raised when a table that must be small, such as a list of pivot columns, exceeds its row limit."""
