"""Exception types that callers may want to handle separately."""


class EmptyInputError(ValueError):
    """A required feed or batch is missing or has no rows."""


class RejectedRowsError(ValueError):
    """A load in strict mode found rows that would otherwise have been quarantined."""


class IntegrityError(RuntimeError):
    """A load would publish tables that violate a warehouse integrity constraint."""


class ConcurrentCommitError(RuntimeError):
    """Another writer committed first. The batch can be retried against the new state."""
