"""Errors raised by the library."""

import re

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException

# SQLSTATE classes caused by a definition's SQL: cardinality violation, data exception, and syntax or access error.
_NON_RETRYABLE_SQLSTATE_CLASSES = ("21", "22", "42")


class MirrorError(Exception):
    """Base class for mirroring errors that require manual intervention."""


class DefinitionError(MirrorError):
    """The supplied keys, columns, cursor or manifest are invalid."""


class ManifestUnavailableError(DefinitionError):
    """A landing table's manifest is missing or unreadable, which happens briefly during a reload."""


class SchemaConflictError(MirrorError):
    """Two schemas conflict in a way that would cause data loss."""


class WriteConflictError(MirrorError):
    """Another writer has already claimed this batch or version number."""


class InvalidRowsError(MirrorError):
    """A batch contains invalid rows, and the caller chose to fail on them."""


class LogExpiredError(MirrorError):
    """Changes after the saved log position have been pruned, so the table must be reloaded."""


def is_non_retryable(error: Exception) -> bool:
    """Return whether the error comes from a definition or its SQL rather than from a transient failure."""
    if isinstance(
        error,
        DefinitionError | LogExpiredError | SchemaConflictError | AnalysisException,
    ):
        return True
    if isinstance(error, Py4JJavaError):
        return bool(
            re.search(
                f"SQL(SyntaxError|Data)Exception|SQLSTATE: ({'|'.join(_NON_RETRYABLE_SQLSTATE_CLASSES)})",
                str(error),
            )
        )
    return isinstance(error, PySparkException) and (
        error.getSqlState() or ""
    ).startswith(_NON_RETRYABLE_SQLSTATE_CLASSES)
