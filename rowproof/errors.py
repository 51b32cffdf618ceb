"""Exceptions raised when a job rejects its input or aborts a run."""


class QualityError(Exception):
    """Base class that lets a scheduler distinguish data errors from crashes."""


class RuleError(QualityError):
    """A rule suite definition is invalid and cannot be applied."""


class InputError(QualityError):
    """The input is missing or does not have the expected format."""


class RowCountMismatchError(QualityError):
    """The valid and failed output row counts do not add up to the input row count."""


class ChecksFailedError(QualityError):
    """At least one reconciliation check did not pass."""
