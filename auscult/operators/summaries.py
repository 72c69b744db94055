"""Helpers and size limits for small results, such as fitted parameters and report metrics."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from auscult.errors import SizeLimitError
from auscult.functions.columns import record

# Maximum number of rows in a summary that is collected or broadcast.
MAX_SUMMARY_ROWS = 200_000


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows. Using Arrow avoids a Python task on every read."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_summary(df: DataFrame, limit: int = MAX_SUMMARY_ROWS) -> list[Row]:
    """Collect a small DataFrame, raising ``SizeLimitError`` rather than truncating if it exceeds ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise SizeLimitError(
            f"Expected at most {limit} rows of {', '.join(df.columns)}"
        )
    return rows


def collect_as_dict(df: DataFrame, key_column: str) -> dict[str, dict]:
    """Collect a small DataFrame as nested dictionaries keyed by ``key_column``."""
    rows = [row.asDict(recursive=True) for row in collect_summary(df)]
    return {row.pop(key_column): row for row in rows}


def materialise_summary(df: DataFrame) -> DataFrame:
    """Materialise a small DataFrame, checking its size, so it can be reused and broadcast without recomputation."""
    return create_local_dataframe(df.sparkSession, collect_summary(df), df.schema)


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame within the row limit; otherwise fall back to a shuffle join."""
    return F.broadcast(df) if n_rows <= MAX_SUMMARY_ROWS else df


class ObservedMetrics:
    """Report metrics collected while a DataFrame is written.

    This avoids a separate scan, and the metrics can cover columns that are dropped before the write.
    """

    def __init__(self):
        self._observation = Observation()

    def watch(
        self, df: DataFrame, aggregates: Mapping[str, Column | Mapping]
    ) -> DataFrame:
        """Attach an observation. The first action on the result, or a projection of it, computes the aggregates."""
        return df.observe(self._observation, record(aggregates).alias("figures"))

    def result(self) -> dict:
        """Return the metrics, nested like the aggregates. Blocks until the observed action completes."""
        return self._observation.get["figures"].asDict(recursive=True)
