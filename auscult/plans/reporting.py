"""Helpers for writing multi-table reports."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from auscult.operators.execution import run_concurrently
from auscult.operators.summaries import create_local_dataframe
from auscult.sources.sinks import write_parquet

# Maps each table name in a report section to the function that computes the table.
Section = Mapping[str, Callable[[], DataFrame]]


def section_of(
    spark: SparkSession, data_dir: str, *jobs: Callable[..., DataFrame], **options
) -> dict:
    """Build a report section that maps each job's name to a callable that runs it."""
    return {job.__name__: partial(job, spark, data_dir, **options) for job in jobs}


def write_sections(
    spark: SparkSession, sections: Mapping[str, Section], folder: str
) -> DataFrame:
    """Compute tables concurrently, write each to ``<section>/<name>.parquet`` and return the table of contents."""

    def write_table(section: str, name: str) -> tuple[str, str, int, str]:
        relative_path = f"{section}/{name}.parquet"
        return (
            section,
            name,
            write_parquet(
                sections[section][name](), f"{folder}/{relative_path}"
            ).count(),
            relative_path,
        )

    write_tasks = [
        partial(write_table, section, name)
        for section, tables in sections.items()
        for name in tables
    ]
    toc_rows = run_concurrently(spark, write_tasks)
    return create_local_dataframe(
        spark,
        toc_rows,
        "section string, table_name string, n_rows bigint, location string",
    )
