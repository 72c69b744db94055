"""Helpers for materialising intermediate tables in shared storage to survive executor loss, and joining them safely."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auscult.sources.storage import scratch_folder, get_shared_folder

MAX_BROADCAST_ROWS = 1_000_000
N_SALTS = 1_024

# Rows can be several megabytes, so keep row groups small and check their size after every row.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}

type Store = Callable[[DataFrame], DataFrame]


def stored(frame: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialise a DataFrame as Parquet in ``folder`` (default: the session's shared folder) and read it back."""
    path = f"{folder or get_shared_folder(frame.sparkSession)}/table-{uuid4().hex}"
    frame.write.options(**PARQUET_OPTIONS).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a version of :func:`stored` whose tables are deleted when the ``with`` block exits."""
    with scratch_folder(spark) as folder:
        yield partial(stored, folder=folder)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialised table if it is small enough. Larger tables use a shuffle join."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def salted_left_join(
    rows: DataFrame, lookup: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Left join ``rows`` to a lookup table with one row per key, salting the join key to handle skew.

    Each key's rows are spread over ``N_SALTS`` salts by hashing the ``salt_by`` column. Lookup rows are replicated only
    for the salts that occur with their key, so rare keys do not fan out. ``rows`` is scanned twice and must not have a
    ``salt`` column.
    """
    rows = rows.withColumn("salt", F.pmod(F.xxhash64(salt_by), N_SALTS).cast("short"))
    salts_by_key = rows.groupBy(key).agg(F.collect_set("salt").alias("salt"))
    salted_lookup = salts_by_key.join(lookup, key).withColumn("salt", F.explode("salt"))
    return rows.join(salted_lookup, [key, "salt"], "left").drop("salt")
