"""Custom exceptions raised by jobs."""


class MissingInputError(FileNotFoundError):
    """Raised when required input files are missing or only partially written."""


class DataQualityError(ValueError):
    """Raised in strict mode for a row that would otherwise be quarantined."""


class ChangedFeedError(DataQualityError):
    """Raised when a store is given a different feed from the one it was initialized with."""


class ConvergenceError(ArithmeticError):
    """Raised when a fit reaches its iteration limit before determining whether a solution exists."""
