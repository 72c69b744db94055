"""Streaming jobs produce the same tables regardless of batching, arrival order and crashes between batches."""

import os
from dataclasses import dataclass
from datetime import UTC, date, datetime
from itertools import count

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from auscult.clinical import EXAM_COLUMNS
from auscult.operators.summaries import create_local_dataframe
from auscult.sources.requests import REQUEST_SCHEMA
from auscult.sources.tables import EXAM_SCHEMA, PREDICTION_SCHEMA
from auscult.streaming import exams, monitors, requests
from auscult.streaming.feeds import FileFeed
from auscult.streaming.tables import MergedTable, append_batch, read_committed_batches
from tests.brute_force import parse_exam_file
from tests.comparing import to_pandas


@dataclass(frozen=True)
class CrashingFeed(FileFeed):
    """A feed that fails after a batch is written but before Spark commits it to the checkpoint."""

    def start(self, stream, write_batch, output_dir):
        def write_and_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise RuntimeError("crash made up for the test")

        return super().start(stream, write_and_crash, output_dir)


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def deliver(spark, landing):
    """Return a helper that streams two files, crashing on the first and restarting for the second."""
    file_ids = count()

    def write_input_file(rows, schema):
        pq.write_table(
            create_local_dataframe(spark, rows, schema).toArrow(),
            landing / f"{next(file_ids)}.parquet",
        )

    def run_with_restart(start_query, schema, first_batch, second_batch):
        write_input_file(first_batch, schema)
        with pytest.raises(StreamingQueryException, match="crash made up"):
            start_query(CrashingFeed(str(landing))).awaitTermination()
        write_input_file(second_batch, schema)
        start_query(FileFeed(str(landing))).awaitTermination()

    return run_with_restart


def march_timestamp(day: int, hour: int = 0) -> datetime:
    return datetime(2024, 3, day, hour, tzinfo=UTC)


def make_exam_row(
    exam_id,
    height=170.0,
    ap_hi=120,
    examined=march_timestamp(1, 23),
    received=march_timestamp(2),
):
    return (
        exam_id,
        18000,
        1,
        height,
        70.0,
        ap_hi,
        80,
        1,
        1,
        0,
        0,
        1,
        0,
        None,
        examined,
        received,
    )


def test_deduplication_counts_each_copy_once_and_keeps_min_id(spark, deliver, output):
    first_batch = [make_exam_row(5, None), make_exam_row(6, None), make_exam_row(7)]
    second_batch = [make_exam_row(2, float("nan")), make_exam_row(9, 180.0)]
    deliver(
        lambda feed: exams.start_exam_deduplication(spark, feed, output),
        EXAM_SCHEMA,
        first_batch,
        second_batch,
    )
    distinct_df = exams.read_distinct_exams(spark, output).select(
        "id", "n_copies", "height"
    )
    assert sorted(map(tuple, distinct_df.collect())) == [
        (2, 3, None),
        (7, 1, 170.0),
        (9, 1, 180.0),
    ]


def test_late_exams_update_daily_quality_for_their_exam_date(spark, deliver, output):
    first_batch = [make_exam_row(1), make_exam_row(2, None, examined=None)]
    second_batch = [make_exam_row(3, 20.0, ap_hi=75, received=march_timestamp(30))]
    deliver(
        lambda feed: monitors.start_quality_monitor(spark, feed, output),
        EXAM_SCHEMA,
        first_batch,
        second_batch,
    )
    daily_rows = sorted(
        map(tuple, monitors.read_daily_quality(spark, output).collect())
    )
    assert daily_rows == [
        (date(2024, 3, 1), 2, 0, 1, 1, 1),
        (date(2024, 3, 2), 1, 1, 0, 0, 0),
    ]


def test_weekly_fairness_counts_each_outcome_once(
    spark, data_dir, usable, deliver, output
):
    male_id, other_male_id = map(int, usable.query("sex == 1").index[:2])
    first_batch = [(male_id, 0.9, 1, None, march_timestamp(10, 23))]
    second_batch = [
        (other_male_id, 0.1, 1, None, march_timestamp(4)),
        (-1, 0.5, 0, 1, march_timestamp(11)),
    ]
    deliver(
        lambda feed: monitors.start_fairness_monitor(spark, feed, data_dir, output),
        PREDICTION_SCHEMA,
        first_batch,
        second_batch,
    )
    assert sorted(
        map(tuple, monitors.read_weekly_fairness(spark, output).collect())
    ) == [
        (date(2024, 3, 4), "Male", 1, 0, 0, 1, 0.5, None, pytest.approx(0.41)),
        (date(2024, 3, 11), "Unknown", 0, 1, 0, 0, None, 1.0, 0.25),
    ]


def test_each_request_is_scored_or_quarantined_exactly_once(
    spark, data_dir, deliver, output
):
    first_batch = [
        (1, 1, 1, None, march_timestamp(9), "{}"),
        (2, 1, 1, None, march_timestamp(9), "[]"),
    ] * 2
    second_batch = [
        *first_batch,
        (3, 1, 1, -5, march_timestamp(1), "{}"),
        (4, None, None, None, march_timestamp(1), "{}"),
    ]
    deliver(
        lambda feed: requests.start_request_scoring(spark, feed, data_dir, output),
        REQUEST_SCHEMA,
        first_batch,
        second_batch,
    )
    assert sorted(
        row.request_id
        for row in read_committed_batches(spark, f"{output}/answers").collect()
    ) == [1, 4]
    quarantined_df = read_committed_batches(spark, f"{output}/set_aside").select(
        "request_id", "reason"
    )
    assert sorted(map(tuple, quarantined_df.collect())) == [
        (2, "bad_payload"),
        (3, "unknown_model"),
    ]


def test_older_or_invalid_request_does_not_overwrite_latest_risk(
    spark, data_dir, deliver, output
):
    first_batch = [
        (10, 1, 1, None, march_timestamp(9), "{}"),
        (20, 2, 1, None, march_timestamp(9), "{}"),
    ]
    second_batch = [
        (11, 1, 1, None, march_timestamp(1), "{}"),
        (12, 1, 1, None, march_timestamp(20), ""),
        (21, 2, 1, None, march_timestamp(9), "{}"),
    ]
    deliver(
        lambda feed: requests.start_latest_risk(spark, feed, data_dir, output),
        REQUEST_SCHEMA,
        first_batch,
        second_batch,
    )
    assert dict(
        requests.read_latest_risk(spark, output)
        .select("patient_id", "request_id")
        .collect()
    ) == {1: 10, 2: 21}


def test_files_are_ingested_once_regardless_of_modification_time(
    spark, landing, output
):
    (landing / "première visite.csv").write_text("id;ap_hi\n1;120\n2;130;9\n")
    with pytest.raises(StreamingQueryException, match="crash made up"):
        exams.start_file_ingestion(
            spark, CrashingFeed(str(landing)), output
        ).awaitTermination()
    (landing / "second.CSV").write_text("ap_lo,ap_hi\n90,140\n")
    os.utime(landing / "second.CSV", (march_timestamp(1).timestamp(),) * 2)
    (landing / "notes.txt").write_text("ap_hi\n150\n")
    exams.start_file_ingestion(spark, FileFeed(str(landing)), output).awaitTermination()
    assert sorted(
        row.ap_hi
        for row in read_committed_batches(spark, f"{output}/raw_exams").collect()
    ) == [120, 140]
    reasons = [
        row.reason
        for row in read_committed_batches(spark, f"{output}/set_aside").collect()
    ]
    assert sorted(reasons) == ["too_many_fields", "unsupported"]


def test_replayed_files_match_reference_csv_parser(spark, data_dir, table):
    parsed_rows = [
        (file.Index, *row)
        for file in table("exam_files").itertuples()
        for row in parse_exam_file(file.file_name, file.body)[0]
    ]
    ap_hi_by_file = (
        pd.DataFrame(parsed_rows, columns=["file_id", *EXAM_COLUMNS])
        .groupby("file_id")
        .ap_hi
    )
    expected = ap_hi_by_file.agg(
        n_rows="size", n_with_pressure="count", mean_ap_hi="mean"
    )
    pd.testing.assert_frame_equal(
        to_pandas(exams.stream_ingest_files(spark, data_dir), "file_id"), expected
    )


def test_multi_file_table_is_replayed_in_place(spark, small_dir, tmp_path, output):
    exams_df = spark.read.parquet(f"{small_dir}/exams.parquet")
    exams_df.repartition(7).write.parquet(f"{tmp_path}/exams.parquet")
    for _ in range(2):
        daily_rows = monitors.stream_daily_quality(
            spark, str(tmp_path), output
        ).collect()
        assert sum(row.n_exams for row in daily_rows) == exams_df.count()
    assert sorted(os.listdir(output)) == ["checkpoint", "daily_quality"]


def test_merged_table_skips_committed_and_reprocesses_uncommitted_batches(
    spark, tmp_path
):
    table = MergedTable(str(tmp_path), ["key"], {"n": F.sum})
    for batch_id in (0, 1, 1, 2, 0, 3):
        table.merge_batch(
            create_local_dataframe(
                spark, [("all", 1), (f"batch {batch_id}", 1)], "key string, n long"
            ),
            batch_id,
        )
    assert dict(table.read(spark).collect()) == {
        "all": 4,
        **{f"batch {i}": 1 for i in range(4)},
    }

    (max(tmp_path.iterdir()) / "_SUCCESS").unlink()
    assert dict(table.read(spark).collect())["all"] == 3
    table.merge_batch(
        create_local_dataframe(spark, [("all", 1)], "key string, n long"), 3
    )
    assert dict(table.read(spark).collect())["all"] == 4


def test_small_batches_do_not_rewrite_large_table(spark, tmp_path):
    table = MergedTable(str(tmp_path), ["key"], {"n": F.sum})
    table.merge_batch(
        spark.range(100_000).selectExpr("nullif(id, 0) AS key", "1L AS n"), 0
    )
    for batch_id in range(1, 41):
        table.merge_batch(
            create_local_dataframe(
                spark, [(None, 1), (-batch_id, 1)], "key long, n long"
            ),
            batch_id,
        )
    assert [name for name in os.listdir(tmp_path) if int(name[-12:]) == 0] == [
        min(os.listdir(tmp_path))
    ]
    merged_df = table.read(spark)
    assert merged_df.count() == 100_040 and merged_df.where("n > 1").collect() == [
        (None, 41)
    ]
    assert len({os.path.dirname(path) for path in merged_df.inputFiles()}) <= 4


def test_uncommitted_batch_is_not_read(spark, tmp_path):
    for batch_id in (0, 1):
        append_batch(spark.range(batch_id, batch_id + 1), str(tmp_path), batch_id)
    (tmp_path / "batch_id=1" / "_SUCCESS").unlink()
    assert read_committed_batches(spark, str(tmp_path)).collect() == [(0,)]
