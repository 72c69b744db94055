"""Exceptions raised by jobs for problems the user can fix."""

import logging
from collections.abc import Callable

logger = logging.getLogger(__name__)


class AuscultError(Exception):
    """Base class for all exceptions in this package."""


class MissingInputError(AuscultError, FileNotFoundError):
    """A required table, file or saved model does not exist."""


class InvalidInputError(AuscultError, ValueError):
    """An input is invalid: wrong format, missing columns, no usable rows, or an out-of-range setting."""


class SizeLimitError(AuscultError):
    """An object that must fit in a single process, such as a model, exceeds its size limit."""


class ConvergenceError(AuscultError):
    """An iterative fit failed to converge, usually because of extreme input values."""


def try_or_log[Result](description: str, action: Callable[[], Result]) -> Result | None:
    """Run ``action``. On failure, log the exception and return None so other candidates can still run."""
    try:
        return action()
    except Exception:
        logger.exception("%s failed", description)
        return None
