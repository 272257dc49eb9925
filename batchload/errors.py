"""Exceptions raised by batchload."""


class SchemaError(ValueError):
    """A column, key or rename does not match the schema."""


class BatchError(ValueError):
    """A batch is missing, malformed or not allowed for its job."""


class DuplicateKeyError(ValueError):
    """An update or upsert received duplicate keys with no ordering to deduplicate them by."""


class ConcurrentLoadError(RuntimeError):
    """A concurrent load committed to the destination first; this load made no changes."""


class DatabaseError(RuntimeError):
    """A SQL database rejected a statement or was unreachable."""

    def __init__(self, message: str, *, retryable: bool = True):
        super().__init__(message)
        self.retryable = retryable
