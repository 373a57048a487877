"""Custom exceptions raised by the jobs."""

import traceback

# Exceptions an explanation search may raise. They are logged for the failing sample and do not stop the others.
SEARCH_FAILURES = (ArithmeticError, LookupError, TypeError, ValueError)


class MissingInputError(FileNotFoundError):
    """A required table, dataset or bundle does not exist."""


class OutputExistsError(FileExistsError):
    """An output already exists, and the caller asked to treat that as an error."""


class DataQualityError(ValueError):
    """A data quality check failed in strict mode, or the input is unusable."""


class TokenizerError(ValueError):
    """The tokenizer that a model was fitted with cannot be restored."""


class TooLargeError(RuntimeError):
    """Data that must fit in a single process exceeds its size limit."""


def format_traceback(error: BaseException) -> str:
    """Format an exception with its traceback and chained causes for the error logs."""
    return "".join(traceback.format_exception(error))
