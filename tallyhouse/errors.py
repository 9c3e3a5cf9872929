"""Exceptions that abort a job. A job that raises one of these has not published any output."""


class TallyhouseError(Exception):
    """Base class for all tallyhouse errors."""


class SchemaMismatchError(TallyhouseError):
    """A table's columns or types don't match its declared schema."""


class ConstraintViolationError(TallyhouseError):
    """A change would violate a declared constraint."""


class MissingTableError(TallyhouseError):
    """The requested table has not been published yet."""


class ConcurrentWriteError(TallyhouseError):
    """A concurrent run published to the same output directory first."""


class LostChangeError(TallyhouseError):
    """A job would overwrite another job's changes to a table without having read them."""
