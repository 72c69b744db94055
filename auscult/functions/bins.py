"""Labeled bins and evenly spaced grids."""

import math
import operator
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from auscult.functions.columns import (
    ColumnOrName,
    column,
    case_when,
    is_finite,
    positive_part,
)


@dataclass(frozen=True)
class Bins:
    """Contiguous labeled bins: ``[a, b)`` by default, ``(a, b]`` if ``right_closed``."""

    edges: tuple[float, ...]
    labels: tuple[str, ...]
    right_closed: bool = False

    def __post_init__(self):
        if len(self.edges) != len(self.labels) + 1:
            raise ValueError("Bins need exactly one edge more than labels")

    @classmethod
    def cut_at(
        cls,
        cut_points: tuple[float, ...],
        labels: tuple[str, ...],
        right_closed: bool = False,
    ) -> "Bins":
        """Create bins from cut points, leaving the first and last bins unbounded."""
        return cls((-math.inf, *cut_points, math.inf), labels, right_closed)

    def label(self, value: ColumnOrName) -> Column:
        """Return the value's bin label, or null if the value is missing or out of range."""
        value, compare = column(value), (
            operator.le if self.right_closed else operator.lt
        )
        cases = [
            (compare(value, float(edge)), label)
            for edge, label in zip(self.edges, (None, *self.labels))
        ]
        return F.when(is_finite(value), case_when(cases))


@dataclass(frozen=True)
class Grid:
    """A grid of ``size`` points ``(start + k * step) / divisor``, computed in double precision.

    Lookups compute the nearest index arithmetically and compare the value with that point only. This takes
    constant time and correctly handles values that fall exactly on a grid point.
    """

    size: int
    divisor: int
    start: int = 0
    step: int = 1

    def point(self, index: ColumnOrName) -> Column:
        """Return the grid point at the given index."""
        return (self.start + self.step * column(index)) / self.divisor

    def nearest(self, value: float) -> int:
        """Return the index of the point nearest to the value's decimal representation. Ties round down."""
        position = (Fraction(str(value)) * self.divisor - self.start) / self.step
        return min(max(math.ceil(position - Fraction(1, 2)), 0), self.size - 1)

    def last_up_to(self, value: ColumnOrName) -> Column:
        """Return the index of the last point at or below the value, or -1 if there is none."""
        return self._last(column(value), operator.le)

    def last_below(self, value: ColumnOrName) -> Column:
        """Return the index of the last point strictly below the value, or -1 if there is none."""
        return self._last(column(value), operator.lt)

    def _last(
        self, value: Column, compare: Callable[[Column, Column], Column]
    ) -> Column:
        nearest_index = F.rint((value * self.divisor - self.start) / self.step)
        insertion_index = nearest_index + compare(
            self.point(nearest_index), value
        ).cast("int")
        return F.least(positive_part(insertion_index), F.lit(self.size)).cast("int") - 1
