"""Exact quantiles of very large columns, computed by histogram refinement instead of sorting.

The first scan counts each column's values in histogram cells with a relative width under 1%, which locates
the cell containing each target rank. If that cell has a single distinct value, as it does for codes and
rounded readings, the rank is resolved. Otherwise the next scan counts only that cell's values, in finer
cells. Two scans usually suffice for millions of rows, and each additional scan handles hundreds of times
as many. Only counts are shuffled, regardless of skew or ties.

Columns are passed as named expressions. For quantiles within a group, make the expression null outside it.
"""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auscult.operators.reshaping import unpivot_finite_by_index
from auscult.operators.summaries import collect_summary, create_local_dataframe

MEDIAN = Fraction(1, 2)
QUARTILES = {"q1": Fraction(1, 4), "median_value": MEDIAN, "q3": Fraction(3, 4)}

# The first scan rounds values to this many significant bits, giving 128 cells per power of two. The cell count
# depends on a column's value range, not its row count: typically about a thousand, and never over 600,000.
CELL_BITS = 8
MAX_CELLS = 2_000_000

# Target total number of subcells per refinement scan, and the minimum number per unresolved cell.
REFINEMENT_CELLS = 2**18
MIN_REFINEMENT_CELLS = 256

# Once the unresolved cells contain at most this many values, group by exact value instead of by subcell.
MAX_LISTED_VALUES = 1_000_000


class Cell(NamedTuple):
    """A histogram bin with a column's ``n`` values from ``low`` to ``high``, all of which round to ``rounded``."""

    column: int
    rounded: float
    low: float
    high: float
    first_rank: int
    n: int
    value_mask: int


class OrderStatistics(NamedTuple):
    """A column's finite value count, values ``at`` selected zero-based ranks, and distinct count lower bound."""

    size: int
    at: Mapping[int, float]
    min_distinct: int = 1

    @property
    def extremes(self) -> tuple[float, float]:
        """The minimum and maximum values."""
        return self.at[0], self.at[self.size - 1]

    def quantile(self, level: Fraction) -> float:
        """Return the linearly interpolated quantile. Its :func:`interpolation_ranks` must have been requested."""
        position = level * (self.size - 1)
        low = self.at[math.floor(position)]
        high = self.at[math.ceil(position)]
        return low + (high - low) * float(position % 1)

    def quartiles(self) -> list[float]:
        """Return the lower quartile, median and upper quartile."""
        return [self.quantile(level) for level in QUARTILES.values()]

    def clipped(self, low: float, high: float) -> "OrderStatistics":
        """Return the column's order statistics after clipping its values to ``[low, high]``."""
        return OrderStatistics(
            self.size,
            {rank: min(max(value, low), high) for rank, value in self.at.items()},
        )


def value_mask() -> Column:
    """Aggregate ``value`` into a 64-bit hash bitmap whose set bit count is a lower bound on the distinct count."""
    return F.expr("bit_or(shiftleft(1L, hash(value) & 63))")


def evenly_spaced_levels(steps: int) -> list[Fraction]:
    """Return evenly spaced quantile levels from 0 to 1 inclusive."""
    return [Fraction(step, steps) for step in range(steps + 1)]


def interpolation_ranks(levels: Iterable[Fraction], size: int) -> set[int]:
    """Return the ranks needed to interpolate the quantiles at the given levels."""
    return {
        round_fn(level * (size - 1))
        for level in levels
        for round_fn in (math.floor, math.ceil)
    }


def compute_exact_quantiles[Name](
    df: DataFrame, columns: Mapping[Name, Column], levels: Iterable[Fraction]
) -> dict[Name, list[float]]:
    """Compute the quantiles at the given levels for each column that has finite values."""
    levels = list(levels)
    column_stats = compute_order_statistics(
        df, columns, lambda _, size: interpolation_ranks(levels, size)
    )
    return {
        name: [stats.quantile(level) for level in levels]
        for name, stats in column_stats.items()
    }


def compute_order_statistics[Name](
    df: DataFrame,
    columns: Mapping[Name, Column],
    ranks: Callable[[Name, int], Iterable[int]],
) -> dict[Name, OrderStatistics]:
    """Compute the min, max and values at ``ranks(name, size)`` for each column that has finite values."""
    if not columns:
        return {}
    names = list(columns)
    expressions = list(columns.values())
    histograms = count_cells(df, expressions)
    sizes = {
        column: cells[-1].first_rank + cells[-1].n
        for column, cells in histograms.items()
    }
    searches = [
        _RankSearch(
            rank, cells[bisect_right(cells, rank, key=lambda cell: cell.first_rank) - 1]
        )
        for column, cells in histograms.items()
        for rank in {0, sizes[column] - 1, *ranks(names[column], sizes[column])}
    ]

    rank_values = defaultdict(dict)
    while searches:
        for search in searches:
            rank_values[search.cell.column][search.rank] = search.value
        unresolved = [search for search in searches if search.value is None]
        searches = _refine_searches(df, expressions, unresolved) if unresolved else []
    masks = {
        column: reduce(or_, (cell.value_mask % 2**64 for cell in cells))
        for column, cells in histograms.items()
    }
    return {
        names[column]: OrderStatistics(
            sizes[column], rank_values[column], masks[column].bit_count()
        )
        for column in histograms
    }


def count_cells(df: DataFrame, expressions: Sequence[Column]) -> dict[int, list[Cell]]:
    """Run the first scan and return ascending cells, keyed by the index of each expression with finite values."""
    counts_df = (
        _rounded_values(df, expressions)
        .groupBy("feature", "rounded")
        .agg(*_cell_aggregates(), value_mask())
    )
    cells, sizes = defaultdict(list), defaultdict(int)
    for column, rounded, low, high, n, mask in sorted(
        collect_summary(counts_df, MAX_CELLS)
    ):
        cells[column].append(Cell(column, rounded, low, high, sizes[column], n, mask))
        sizes[column] += n
    return dict(cells)


class _RankSearch(NamedTuple):
    """A target rank and the narrowest cell known to contain it."""

    rank: int
    cell: Cell

    @property
    def value(self) -> float | None:
        """The value at the rank if the cell's min and max determine it, otherwise None."""
        if self.cell.low == self.cell.high or self.rank == self.cell.first_rank:
            return self.cell.low
        return (
            self.cell.high
            if self.rank == self.cell.first_rank + self.cell.n - 1
            else None
        )


def _cell_aggregates() -> list[Column]:
    return [
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.count("*").alias("n"),
    ]


def _rounded_values(df: DataFrame, expressions: Sequence[Column]) -> DataFrame:
    """Round values to ``CELL_BITS`` significant bits by Veltkamp splitting, which is far cheaper than a logarithm."""
    bounded = F.least(F.greatest("value", F.lit(-1e290)), F.lit(1e290))
    scaled = bounded * (2.0 ** (53 - CELL_BITS) + 1)
    return unpivot_finite_by_index(df, expressions).withColumn(
        "rounded", scaled - (scaled - bounded)
    )


def _refine_searches(
    df: DataFrame, expressions: Sequence[Column], searches: Sequence[_RankSearch]
) -> list[_RankSearch]:
    """Rescan the unresolved columns and narrow each search to the subcell containing its rank."""
    spark = df.sparkSession
    cells = sorted({search.cell for search in searches})
    columns = sorted({cell.column for cell in cells})
    cell_ids = {cell: cell_id for cell_id, cell in enumerate(cells)}
    cells_df = create_local_dataframe(
        spark,
        [
            (cell_id, columns.index(cell.column), cell.rounded, cell.low, cell.high)
            for cell, cell_id in cell_ids.items()
        ],
        "cell_no int, feature int, rounded double, start double, stop double",
    )
    target_ranks_df = create_local_dataframe(
        spark,
        [(cell_ids[cell], rank - cell.first_rank) for rank, cell in searches],
        "cell_no int, place bigint",
    )

    value = F.col("value")
    start = F.col("start")
    stop = F.col("stop")
    if sum(cell.n for cell in cells) <= MAX_LISTED_VALUES:
        subcell_key = value
    else:
        subcell_key = F.floor(
            (value - start)
            / (stop - start)
            * max(REFINEMENT_CELLS // len(cells), MIN_REFINEMENT_CELLS)
        )
    matches_df = (
        _rounded_values(df, [expressions[column] for column in columns])
        .join(F.broadcast(cells_df), ["feature", "rounded"])
        .where(value.between(start, stop))
        .groupBy("cell_no", subcell_key.alias("piece"))
        .agg(*_cell_aggregates())
        .withColumn(
            "n_below",
            F.sum("n").over(Window.partitionBy("cell_no").orderBy("piece"))
            - F.col("n"),
        )
        .join(F.broadcast(target_ranks_df), "cell_no")
        .where("place >= n_below AND place < n_below + n")
    )

    refined_searches = []
    for row in matches_df.collect():
        cell = cells[row.cell_no]
        subcell = cell._replace(
            low=row.low,
            high=row.high,
            first_rank=cell.first_rank + row.n_below,
            n=row.n,
        )
        refined_searches.append(_RankSearch(cell.first_rank + row.place, subcell))
    if len(refined_searches) != len(searches):
        raise ValueError("The rows changed while their quantiles were being searched")
    return refined_searches
