"""Custom exceptions raised by jobs."""


class InputError(ValueError):
    """The input as a whole is invalid, e.g. a directory with no tables or filters with mismatched sizes."""


class VerificationError(RuntimeError):
    """A job's output did not match its source during read-back verification."""
