"""Exceptions raised by lineflow jobs."""


class MissingInputError(ValueError):
    """Raised when a job's upstream data is not yet available."""


class ConcurrentWriteError(RuntimeError):
    """Raised when another job committed to the same warehouse first. It is safe to retry."""
