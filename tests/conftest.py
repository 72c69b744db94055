"""Shared Spark session and test data fixtures."""

import os
import shutil
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from auscult.clinical import FEATURES
from auscult.session import build_session

FIXED_TABLES = (
    "clinics",
    "model_packages",
    "model_trees",
    "exam_files",
    "score_requests",
)
DIRTY_TABLES = (
    "exams",
    "cohort",
    "patient_features",
    "predictions",
    "candidate_scores",
)
NON_NULL_COLUMNS = ("id", "patient_id", "received_at", "model_name", "holdout")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Local session with tiny partitions, so small inputs span several ranges, and a deliberately non-UTC time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32kb",
            "spark.sql.session.timeZone": "Asia/Tokyo",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def many_ranges(spark):
    """Disable AQE partition coalescing so that even a few rows are spread over several tasks."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="session")
def plain_dir():
    """Path to the unmodified sample tables, which have over 10,000 usable patients."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    """Path to the smallest sample tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def data_dir(plain_dir, tmp_path_factory):
    """Path to a copy of the sample tables with synthetic nulls, NaNs, infinities and negative zeros injected."""
    output_dir = tmp_path_factory.mktemp("tables")
    rng = np.random.default_rng(1)
    for name in FIXED_TABLES:
        shutil.copyfile(f"{plain_dir}/{name}.parquet", output_dir / f"{name}.parquet")
    for name in DIRTY_TABLES:
        table = pq.read_table(f"{plain_dir}/{name}.parquet")
        columns = {}
        for field in table.schema:
            columns[field.name] = table[field.name]
            special_values = (
                [None, np.nan, np.inf, -np.inf, -0.0]
                if pa.types.is_floating(field.type)
                else [None]
            )
            for value in special_values if field.name not in NON_NULL_COLUMNS else []:
                mask = rng.random(table.num_rows) < 0.002
                columns[field.name] = pc.if_else(
                    mask, pa.scalar(value, field.type), columns[field.name]
                )
        pq.write_table(pa.table(columns), output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def duck(data_dir):
    """A DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in FIXED_TABLES + DIRTY_TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


@pytest.fixture(scope="session")
def table(data_dir):
    """Reader that loads a ``data_dir`` table into pandas, indexed by its first column, with infinities as NaN."""

    def read_table(name):
        pdf = pq.read_table(f"{data_dir}/{name}.parquet").to_pandas()
        return (
            pdf.set_index(pdf.columns[0])
            .sort_index()
            .replace([np.inf, -np.inf], np.nan)
        )

    return read_table


@pytest.fixture(scope="session")
def usable(table):
    """Patients in ``data_dir`` that are valid for training: a binary target and no missing features."""
    return (
        table("patient_features")
        .query("target in (0, 1)")
        .dropna(subset=list(FEATURES))
        .astype(float)
    )
