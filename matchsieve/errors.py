"""Job exceptions with user-facing error messages."""


class MatchsieveError(Exception):
    """Base class for non-retryable job failures."""


class MissingTableError(MatchsieveError):
    """An input or stored table does not exist."""


class MissingModelError(MatchsieveError):
    """No model has been saved under the requested prefix."""


class UnusableInputError(MatchsieveError):
    """The input exists, but its contents are invalid for the job."""
