"""Exceptions that intentionally abort a job, each with an actionable error message."""


class ChalklineError(Exception):
    """Base class for errors caused by a job's inputs or configuration."""


class MissingTableError(ChalklineError):
    """A required table does not exist."""


class SchemaError(ChalklineError):
    """An input does not match its declared schema."""


class SettingsError(ChalklineError):
    """The settings contradict each other, or those that a stored table was built with."""


class QualityGateError(ChalklineError):
    """A build depends on an upstream table that has not passed its data tests."""


class PrivacyError(ChalklineError):
    """A table with PII columns would be exposed to reporting."""


class CursorError(ChalklineError):
    """A cursor cannot be parsed. Continuing without one would silently reload the full history."""


class RegistryError(ChalklineError):
    """The phone registry violates the constraint of one active number per user."""
