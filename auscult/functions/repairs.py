"""Correction rules for readings entered with an extra or missing digit, or in a different unit."""

import math
import sys
from dataclasses import dataclass

from pyspark.sql import Column

from auscult.clinical import DAYS_PER_YEAR
from auscult.functions.columns import finite_or_null, case_when

POSITIVE_RANGE = (math.ulp(0.0), sys.float_info.max)


@dataclass(frozen=True)
class Rescale:
    """Rule that scales readings in ``[low, high]`` by ``10 ** places``."""

    low: float
    high: float
    places: int

    def apply(self, reading: Column) -> Column:
        """Rescale a reading. Scaling down uses division because multiplying by 0.1 may not give the nearest double."""
        return (
            reading * 10**self.places if self.places > 0 else reading / 10**-self.places
        )


@dataclass(frozen=True)
class UnitRepair:
    """Rules for converting a raw column to a measure: values are rescaled, left unchanged or set to null.

    ``per_unit`` is the conversion factor (raw units per target unit), if the units differ.
    """

    source: str
    rescales: tuple[Rescale, ...] = ()
    kept: tuple[float, float] = POSITIVE_RANGE
    per_unit: float | None = None

    def reading(self) -> Column:
        """Return the raw reading converted to the target unit, or null if it is missing."""
        return (
            finite_or_null(self.source) / self.per_unit
            if self.per_unit
            else finite_or_null(self.source)
        )

    def rescaled(self, reading: Column) -> Column:
        """Apply the first matching rescale rule, or return null if none matches."""
        return case_when(
            (reading.between(rule.low, rule.high), rule.apply(reading))
            for rule in self.rescales
        )


# Repair rules per measure, covering the ranges that can be reliably fixed by shifting the decimal point.
REPAIRS = {
    "age_years": UnitRepair("age", per_unit=DAYS_PER_YEAR),
    "height": UnitRepair(
        "height", (Rescale(1, 2.5, places=2), Rescale(1000, 2500, places=-1))
    ),
    "weight": UnitRepair("weight", (Rescale(400, 3000, places=-1),)),
    "systolic_bp": UnitRepair(
        "ap_hi",
        (Rescale(7, 9, places=1), Rescale(700, 2500, places=-1)),
        kept=(10, 299),
    ),
    "diastolic_bp": UnitRepair(
        "ap_lo",
        (
            Rescale(4, 9, places=1),
            Rescale(400, 900, places=-1),
            Rescale(1000, 1500, places=-1),
        ),
        kept=(10, 299),
    ),
}
