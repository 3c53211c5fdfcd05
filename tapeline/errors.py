"""Exceptions for user-actionable job failures."""


class TapelineError(Exception):
    """Base class for errors that the CLI reports without a stack trace."""


class MissingInputError(TapelineError, FileNotFoundError):
    """An input file or folder does not exist."""


class BadDataError(TapelineError, ValueError):
    """Data failed strict-mode validation or a verification check."""


class UnsafeSetupError(TapelineError, ValueError):
    """The given paths or settings could cause data loss."""
