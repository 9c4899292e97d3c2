"""Exceptions that callers can handle."""


class StarloomError(Exception):
    """Base class for all errors raised by this library."""


class ConfigurationError(StarloomError):
    """A setting is missing or has an invalid value."""


class MissingInputError(StarloomError):
    """A feed, table or required column is missing."""


class SkippedFilesError(StarloomError):
    """A file could not be staged in strict mode."""


class RejectedRowsError(StarloomError):
    """A row failed validation against its target table during a strict load."""


class ConcurrentWriteError(StarloomError):
    """Another writer committed to the table first; the load can be retried."""
