"""User-facing exceptions for actionable job failures."""


class BarbwatchError(Exception):
    """Base class for this library's exceptions."""


class SchemaMismatchError(BarbwatchError):
    """A declared column is missing from a stored table or has a different data type."""


class MissingClassError(BarbwatchError, ValueError):
    """The training data is missing the toxic or the non-toxic class; both are required."""


class ConvergenceError(BarbwatchError):
    """A fit that is required to converge reached its iteration limit first."""


class ModelUnavailable(BarbwatchError):
    """The requested model or its weights were not found in the registry."""


class OutputExists(BarbwatchError, FileExistsError):
    """The output already exists and the job is not allowed to overwrite it."""
