"""Reversible, alphabetically ordered label encoding for string columns of any cardinality."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auscult.functions.columns import (
    columns_by_name,
    clip,
    column,
    decode,
    encode,
    finite_or_null,
)
from auscult.operators.distribution import Distribution
from auscult.operators.reshaping import unpivot
from auscult.operators.summaries import collect_summary

# Label lists within these limits are inlined as expressions; larger ones are joined as a lookup table.
MAX_INLINE_LABELS = 64
MAX_INLINE_BYTES = 64_000

# In the lookup join, labels above this fraction of their column are treated as hot keys and broadcast.
HOT_KEY_FRACTION = 1e-3


def fit_label_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build a lookup table of each column's distinct non-null values.

    Each ``label`` has a zero-based ``code`` in code point order and a relative frequency (``share``).
    """
    labels_df = unpivot(df, columns_by_name(columns), "column_name", "label").dropna(
        subset="label"
    )
    ranked_df = Distribution.of(labels_df, "label", ["column_name"]).cumulative(
        "n", labels=F.lit(1)
    )
    return ranked_df.selectExpr(
        "column_name",
        "value AS label",
        "int(labels_below) AS code",
        "n / n_total AS share",
    )


@dataclass(frozen=True)
class LabelEncoder:
    """Encodes and decodes labels using a lookup table from :func:`fit_label_table`."""

    table: DataFrame
    sizes: dict[str, int]
    short_lists: dict[str, list[str]]

    @classmethod
    def of(cls, lookup_df: DataFrame) -> "LabelEncoder":
        """Build an encoder, collecting each column's cardinality and the label lists small enough to inline."""
        stats = collect_summary(
            lookup_df.groupBy("column_name").agg(
                F.count("*").alias("n"), F.sum(F.octet_length("label")).alias("n_bytes")
            )
        )
        inline_labels = {
            row.column_name: []
            for row in stats
            if row.n <= MAX_INLINE_LABELS and row.n_bytes <= MAX_INLINE_BYTES
        }
        inline_df = lookup_df.where(F.col("column_name").isin(*inline_labels)).select(
            "code", "column_name", "label"
        )
        for _, name, label in sorted(collect_summary(inline_df)):
            inline_labels[name].append(label)
        return cls(lookup_df, {row.column_name: row.n for row in stats}, inline_labels)

    def encode(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Replace labels with their codes. Nulls and labels not seen during fitting map to null."""
        inline_labels = self._inline_lists(columns)
        df = df.withColumns(
            {
                name: encode(name, labels).cast("int")
                for name, labels in inline_labels.items()
            }
        )
        for name in [name for name in columns if name not in inline_labels]:
            df = self._look_up(df, name, "label", "code")
        return df

    def decode(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Replace numeric codes with labels, after rounding and clipping them to the column's code range."""
        inline_labels = self._inline_lists(columns)
        df = df.withColumns(
            {
                name: clip(
                    F.rint(finite_or_null(name)), 0, self.sizes.get(name, 1) - 1
                ).cast("int")
                for name in columns
            }
        ).withColumns(
            {
                name: decode(name, labels).cast("string")
                for name, labels in inline_labels.items()
            }
        )
        for name in [name for name in columns if name not in inline_labels]:
            df = self._look_up(df, name, "code", "label")
        return df

    def _inline_lists(self, columns: Sequence[str]) -> dict[str, list[str]]:
        inline_cols = [
            name
            for name in columns
            if name in self.short_lists or name not in self.sizes
        ]
        return {name: self.short_lists.get(name, []) for name in inline_cols}

    def _look_up(
        self, df: DataFrame, name: str, source_col: str, target_col: str
    ) -> DataFrame:
        """Map a column through the lookup table, avoiding join skew from frequent labels.

        At most ``1 / HOT_KEY_FRACTION`` labels can be hot keys, so those are broadcast. Rows with hot or
        null keys are then salted to spread them across partitions in the shuffle join for the remaining labels.
        """
        lookup_df = self.table.where(F.col("column_name") == name)
        is_hot = F.col("share") > HOT_KEY_FRACTION
        hot_df = (
            lookup_df.where(is_hot).select(source_col, target_col).toDF(name, "_hot")
        )
        rare_df = (
            lookup_df.where(~is_hot)
            .select(source_col, target_col, F.lit(0))
            .toDF(name, "_rare", "_salt")
        )
        needs_salt = F.col("_hot").isNotNull() | column(name).isNull()
        return (
            df.join(F.broadcast(hot_df), name, "left")
            .withColumn("_salt", F.when(needs_salt, F.hash("*")).otherwise(0))
            .join(rare_df, [name, "_salt"], "left")
            .withColumn(name, F.coalesce("_hot", "_rare"))
            .select(*map(column, df.columns))
        )
