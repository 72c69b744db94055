"""Reshape columns into rows so that multiple features or groupings can be processed in one scan."""

from collections.abc import Iterable, Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auscult.functions.columns import (
    ColumnOrName,
    Scalar,
    alias_columns,
    column,
    is_finite,
    explode_records,
)
from auscult.operators.summaries import create_local_dataframe


def aggregate_to_rows(
    df: DataFrame,
    key_column: str,
    aggregates: Mapping[str, Mapping[str, Column | Scalar]],
) -> DataFrame:
    """Compute global aggregates in one pass, returning one row per entry with its name in ``key_column``."""
    return df.agg(
        explode_records(
            {key_column: name, **fields} for name, fields in aggregates.items()
        )
    )


def complete_key_combinations(
    df: DataFrame, key_values: Mapping[str, Sequence], zero: Iterable[str] = ()
) -> DataFrame:
    """Reindex a summary to every combination of key values, filling nulls in the ``zero`` columns with 0."""
    combinations_df = create_local_dataframe(
        df.sparkSession, product(*key_values.values()), df.select(*key_values).schema
    )
    return combinations_df.join(df, list(key_values), "left").fillna(0, list(zero))


def unpivot(
    df: DataFrame,
    expressions: Mapping[str, Column],
    name_column: str,
    value_column: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot named expressions into name and value columns, with one row per input row and expression."""
    return df.select(*keep, *alias_columns(expressions)).unpivot(
        list(keep), None, name_column, value_column
    )


def explode_by_factor(
    df: DataFrame, factors: Mapping[str, Column], keep: Sequence[str]
) -> DataFrame:
    """Emit each row once per ``factor`` for which its ``group_name`` is not null."""
    return unpivot(df, factors, "factor", "group_name", keep).dropna(
        subset="group_name"
    )


def unpivot_finite_by_index(
    df: DataFrame, columns: Iterable[ColumnOrName], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into ``feature`` (the column index) and ``value``, keeping only finite values."""
    values = F.array(*[column(col).cast("double") for col in columns])
    return df.select(*keep, F.posexplode(values).alias("feature", "value")).where(
        is_finite("value")
    )


def unpivot_finite_by_name(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot like :func:`unpivot_finite_by_index`, but with the column name as ``feature``."""
    return with_feature_names(unpivot_finite_by_index(df, columns, keep), columns)


def with_feature_names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace feature indices with names. Indices hash faster, so this is best done after aggregating."""
    return df.withColumn("feature", F.get(F.lit(list(columns)), "feature"))
