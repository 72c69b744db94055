"""Shared column expressions for operators that run without Python on the executors."""

import json
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda references it for every array element."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def large_literal(value: list | dict, schema: str) -> Column:
    """Build a literal column from a large list or dict, sending it to the JVM as a single JSON string."""
    return F.from_json(F.lit(json.dumps(value)), schema)
