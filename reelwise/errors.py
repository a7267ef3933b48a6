"""Exceptions raised when a job receives invalid input data."""


class InputError(ValueError):
    """Raised when an input table is missing or invalid."""


class NoDatedRowsError(InputError):
    """Raised when recency cannot be computed because no row has an event day."""


class InvalidListsError(InputError):
    """Raised when a recommendation table violates the constraints that the metrics rely on."""
