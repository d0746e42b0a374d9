"""Custom exceptions raised by jobs."""


class DataQualityError(RuntimeError):
    """Raised when rows violate a table constraint or row counts fail to reconcile."""


class ConfigurationError(ValueError):
    """Raised when a job's configuration is invalid."""
