"""General-purpose column expression helpers that behave the same with ANSI mode on or off."""

import math
import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str
Scalar = str | float | bool | None


def column(value: ColumnOrName) -> Column:
    """Reference a column by its exact name, escaping dots and backticks. Column inputs are returned unchanged."""
    return (
        F.expr("`" + value.replace("`", "``") + "`")
        if isinstance(value, str)
        else value
    )


def columns_by_name(names: Iterable[str]) -> dict[str, Column]:
    """Map each name to its column reference."""
    return {name: column(name) for name in names}


def alias_columns(expressions: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in ``select`` or ``agg``."""
    return [expression.alias(name) for name, expression in expressions.items()]


def number(value: float | None) -> Column:
    """Return a double literal, or a null of type double for None."""
    return F.lit(None).cast("double") if value is None else F.lit(float(value))


def is_finite(value: ColumnOrName) -> Column:
    """Check whether a value is finite, propagating nulls. NaN yields false as Spark orders it above infinity."""
    return F.abs(column(value).cast("double")) < math.inf


def is_missing(value: ColumnOrName) -> Column:
    """Check whether a value is null, NaN or infinite. Never returns null."""
    return F.isnull(finite_or_null(value))


def finite_or_null(value: ColumnOrName) -> Column:
    """Cast a value to double, replacing NaN and infinities with null."""
    as_double = column(value).cast("double")
    return F.when(F.abs(as_double) < math.inf, as_double)


def null_outside(value: ColumnOrName, low: float, high: float) -> Column:
    """Replace values outside ``[low, high]`` with null."""
    value = column(value)
    return F.when(value.between(low, high), value)


def clip(value: Column, low: float, high: float) -> Column:
    """Clip values to ``[low, high]``, preserving nulls."""
    return F.when(
        F.isnotnull(value), F.least(F.greatest(value, F.lit(low)), F.lit(high))
    )


def positive_part(value: ColumnOrName) -> Column:
    """Return the value if it is positive, otherwise zero."""
    return F.greatest(value, F.lit(0))


def safe_divide(
    numerator: ColumnOrName, denominator: ColumnOrName, undefined: float | None = None
) -> Column:
    """Divide two columns, returning ``undefined`` if the denominator is zero or either input is null."""
    quotient = F.try_divide(numerator, denominator)
    return quotient if undefined is None else F.coalesce(quotient, number(undefined))


def percent(
    part: ColumnOrName, total: ColumnOrName, undefined: float | None = None
) -> Column:
    """Return ``part`` as a percentage of ``total``."""
    return safe_divide(100.0 * column(part), total, undefined)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, which stays exact for counts beyond double precision."""
    return F.call_function("div", dividend, F.lit(divisor))


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(F.negative(log_odds)))


def has_multiple_values(value: ColumnOrName) -> Column:
    """Return an aggregate that checks for more than one distinct value.

    Compares min and max because rounding error can give a constant column a small nonzero variance.
    """
    return F.min(value) < F.max(value)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(operator.or_, conditions)


def sum_of(terms: Iterable[Column]) -> Column:
    """Sum expressions row-wise, from left to right."""
    return reduce(operator.add, list(terms) or [F.lit(0)])


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row."""
    return sum_of(F.when(condition, 1).otherwise(0) for condition in conditions)


def case_when(
    cases: Iterable[tuple[Column, Column | Scalar]], otherwise: Column | Scalar = None
) -> Column:
    """Build a CASE WHEN expression from ``(condition, result)`` pairs, evaluated in order."""
    case_expr = None
    for condition, result in cases:
        case_expr = (
            F.when(condition, result)
            if case_expr is None
            else case_expr.when(condition, result)
        )
    if case_expr is None:
        return F.lit(otherwise)
    return case_expr if otherwise is None else case_expr.otherwise(otherwise)


def recode(
    value: ColumnOrName,
    mapping: Mapping[Scalar, Column | Scalar],
    otherwise: Scalar = None,
) -> Column:
    """Recode values by exact match against a small mapping."""
    value = column(value)
    return case_when(
        ((value == key, result) for key, result in mapping.items()), otherwise
    )


def encode(label: ColumnOrName, labels: Iterable[Scalar]) -> Column:
    """Encode a label as its zero-based index in ``labels``, or null if it is unknown."""
    return recode(label, {text: code for code, text in enumerate(labels)})


def decode(code: ColumnOrName, labels: Iterable[Column | Scalar]) -> Column:
    """Return the label at index ``code``, or null if the code is unknown."""
    return recode(code, dict(enumerate(labels)))


def record(fields: Mapping[str, Column | Scalar | Mapping]) -> Column:
    """Build a struct from named expressions and literals. Nested mappings become nested structs."""
    values = [
        record(value) if isinstance(value, Mapping) else value
        for value in fields.values()
    ]
    return F.named_struct(
        *[F.lit(part) for field in zip(fields, values) for part in field]
    )


def explode_records(records: Iterable[Mapping[str, Column | Scalar]]) -> Column:
    """Return a generator expression that explodes each input row into one row per :func:`record`."""
    return F.inline(F.array(*map(record, records)))


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression in a generator so Spark does not inline it into downstream filters."""
    return F.explode(F.array(value))
