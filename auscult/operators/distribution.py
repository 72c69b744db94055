"""Exact ranks and AUC without sorting a large group in a single task.

Both need the number of rows below each value. A window ordered over a whole group would shuffle that group
into one task, so the count is built in three steps:

1. Rows are aggregated by distinct value before the shuffle, which avoids skew from frequent values.
2. The distinct values are range-partitioned. Large groups span partitions, and small groups share one.
3. A prefix sum within each partition is added to the total of the preceding partitions. It is computed over
   the already sorted Arrow batches, because a window would trigger another shuffle.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from auscult.functions.classification import class_counts
from auscult.functions.columns import alias_columns, safe_divide
from auscult.operators.execution import partition_count
from auscult.operators.reshaping import unpivot_finite_by_index, with_feature_names
from auscult.operators.summaries import broadcast_if_small
from auscult.sources.storage import checkpoint_dataframe


@dataclass(frozen=True)
class Distribution:
    """Range-partitioned value counts per group.

    ``counts`` has the key columns (which must not be null), ``value``, its partition ID ``range_no`` and the
    count ``n``. With a 0/1 label it also has the class counts ``pos`` and ``neg``. ``n_ranges`` is the number
    of partitions, set by :meth:`stored`.
    """

    counts: DataFrame
    keys: tuple[str, ...]
    n_ranges: int | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        value_col: str,
        keys: Sequence[str] = (),
        label_col: str | None = None,
    ) -> "Distribution":
        """Count the values of one column, which may have any orderable type but must not be null."""
        agg_exprs = class_counts(label_col) if label_col else {"n": F.count("*")}
        return cls._in_ranges(
            df.groupBy(*keys, F.col(value_col).alias("value")).agg(
                *alias_columns(agg_exprs)
            ),
            keys,
        )

    @classmethod
    def of_columns(
        cls, df: DataFrame, columns: Sequence[str], label_col: str
    ) -> "Distribution":
        """Count the finite values of several numeric columns, keyed by column name in ``feature``."""
        counts_df = (
            unpivot_finite_by_index(df, columns, [label_col])
            .groupBy("feature", "value")
            .agg(*alias_columns(class_counts(label_col)))
        )
        return cls._in_ranges(with_feature_names(counts_df, columns), ["feature"])

    @classmethod
    def _in_ranges(cls, counts_df: DataFrame, keys: Sequence[str]) -> "Distribution":
        partitioned_df = counts_df.repartitionByRange(
            *keys, "value"
        ).sortWithinPartitions(*keys, "value")
        return cls(
            partitioned_df.withColumn("range_no", F.spark_partition_id()), tuple(keys)
        )

    def stored(self) -> "Distribution":
        """Return this distribution checkpointed for reuse.

        Spark picks range boundaries by sampling, so only a checkpoint guarantees all readers the same partitions.
        """
        if self.n_ranges is not None:
            return self
        counts_df = checkpoint_dataframe(self.counts)
        return replace(self, counts=counts_df, n_ranges=partition_count(counts_df))

    def where(self, condition: Column) -> "Distribution":
        """Filter the distribution to the groups matching ``condition``."""
        return replace(self, counts=self.counts.where(condition))

    def concordance(self, **extra_exprs: Column) -> DataFrame:
        """Compute the class counts ``pos`` and ``neg``, the ``auc`` and the sums of ``extra_exprs`` per group.

        The AUC is the fraction of ``concordant`` pairs: those in which the positive row has the greater
        value, with ties counting half. Pairs within a partition are counted locally, and pairs across
        partitions are derived from the partition totals.
        """
        partition_keys = [*self.keys, "range_no"]
        sum_cols = ["pos", "neg", *extra_exprs]
        pos = F.col("pos").cast("double")
        neg = F.col("neg")
        subtotals_df = (
            _with_partition_prefix_sums(self.counts, self.keys, ["neg"])
            .withColumns(extra_exprs)
            .groupBy(*partition_keys)
            .agg(
                *_sums(sum_cols),
                F.sum(pos * (F.col("neg_in_range") + neg / 2)).alias("concordant"),
            )
        )
        return (
            subtotals_df.withColumn(
                "neg_below", _exclusive_prefix_sum("neg", self.keys, "range_no")
            )
            .groupBy(*self.keys)
            .agg(
                *_sums(sum_cols),
                F.sum(F.col("concordant") + pos * F.col("neg_below")).alias(
                    "concordant"
                ),
            )
            .fillna(0, sum_cols)
            .withColumn("auc", safe_divide("concordant", pos * neg))
        )

    def cumulative(self, *columns: str, **extra_exprs: Column) -> DataFrame:
        """Return the counts with exclusive prefix sums and group totals of the given integer columns.

        ``<column>_below`` is the sum over smaller values, and ``<column>_total`` is the sum over the group.
        """
        checkpointed = self.stored()
        partition_keys = [*self.keys, "range_no"]
        sum_cols = [*columns, *extra_exprs]
        counts_df = checkpointed.counts.withColumns(extra_exprs)
        subtotals_df = counts_df.groupBy(*partition_keys).agg(*_sums(sum_cols))
        offsets_df = subtotals_df.withColumns(
            _prefix_sums_and_totals(sum_cols, self.keys, "range_no")
        ).drop(*sum_cols)
        n_offsets = checkpointed.n_ranges
        if self.keys:
            offsets_df = checkpoint_dataframe(offsets_df)
            n_offsets = offsets_df.count()
        joined_df = _with_partition_prefix_sums(counts_df, self.keys, sum_cols).join(
            broadcast_if_small(offsets_df, n_offsets), partition_keys
        )
        prefix_sums = {
            f"{name}_below": F.col(f"{name}_below") + F.col(f"{name}_in_range")
            for name in sum_cols
        }
        return joined_df.withColumns(prefix_sums).drop(
            *(f"{name}_in_range" for name in sum_cols)
        )


def _with_partition_prefix_sums(
    counts_df: DataFrame, keys: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Add ``<column>_in_range``, the exclusive prefix sum per group within each sorted partition."""
    schema = StructType(
        [
            *counts_df.schema,
            *(StructField(f"{name}_in_range", LongType()) for name in sum_cols),
        ]
    )

    def add_prefix_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prev_group, carry = None, 0
        for batch in batches:
            is_group_start = np.zeros(len(batch), bool)
            for key in keys:
                is_group_start[1:] |= np.array(
                    pc.not_equal(batch[key][1:], batch[key][:-1])
                )
            group_start_idx = np.maximum.accumulate(
                is_group_start * np.arange(len(batch))
            )
            values = np.array([batch[name].to_numpy() for name in sum_cols], np.int64)
            prefix_sums = values.cumsum(axis=1) - values
            prefix_sums -= prefix_sums[:, group_start_idx]
            if [batch[key][0] for key in keys] == prev_group:
                prefix_sums += carry * (group_start_idx == 0)
            prev_group = [batch[key][-1] for key in keys]
            carry = prefix_sums[:, -1:] + values[:, -1:]
            yield pa.record_batch([*batch.columns, *prefix_sums], schema.names)

    return counts_df.mapInArrow(add_prefix_sums, schema)


def _sums(sum_cols: Iterable[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in sum_cols]


def _exclusive_prefix_sum(sum_col: str, keys: Sequence[str], order: str) -> Column:
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(sum_col).over(running_window) - F.col(sum_col)


def _prefix_sums_and_totals(
    sum_cols: Iterable[str], keys: Sequence[str], order: str
) -> dict[str, Column]:
    group_window = (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    sums = {}
    for name in sum_cols:
        sums |= {
            f"{name}_below": _exclusive_prefix_sum(name, keys, order),
            f"{name}_total": F.sum(name).over(group_window),
        }
    return sums
