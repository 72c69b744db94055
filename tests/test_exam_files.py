"""Test exam file ingestion against Python's CSV reader."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from auscult.clinical import EXAM_COLUMNS
from auscult.errors import MissingInputError
from auscult.operators.summaries import create_local_dataframe
from auscult.plans.preparation.ingestion import (
    audit_exam_files,
    ingest_exam_files,
    ingest_exam_folder,
)
from auscult.sources import folders
from auscult.sources.exam_files import audit_lines, explode_delivery_lines, ingest_lines
from tests.brute_force import parse_exam_file
from tests.comparing import to_pandas

# Synthetic edge-case and malformed files: file name -> (body, expected status).
FILES = {
    "relevé [1] 5%+.CSV": (
        '\N{BYTE ORDER MARK}"Id";age;note;ap_hi\r\n\r\n1; 200 ;"a;""b""";"120"\r\n2;1,5\r\n',
        "ok",
    ),
    "reordered.csv": ("\n\nap_hi,age\n1e2,NA\nap_hi,age\n1,2,3\n,\n1e999,.5", "ok"),
    "tabs.csv": ("age\tap_hi\n1\t2\n", "unknown_columns"),
    "capitals.csv": ("AGE;AP_HI\n1;2\n", "unknown_columns"),
    "header only.csv": ("age;ap_hi\n", "empty"),
    "nothing.csv": ("", "empty"),
    "_a.csv": ("age\n41\n", "ok"),
    ".b.csv": ("\N{BYTE ORDER MARK}\r\nage\r\n42", "ok"),
    "backup.csv.bak": ("age\n1\n", "unsupported"),
}
EXPECTED_ROWS = Counter(
    row for name, (body, _) in FILES.items() for row in parse_exam_file(name, body)[0]
)


def read_stored_records(folder):
    table = pq.read_table(
        folder / "deliveries.parquet" / "reason=ok", columns=list(EXAM_COLUMNS)
    )
    return Counter(tuple(row.values()) for row in table.to_pylist())


def test_stored_file_ingestion_matches_csv_module(spark, data_dir, table, tmp_path):
    parsed = {
        file.Index: parse_exam_file(file.file_name, file.body)
        for file in table("exam_files").itertuples()
    }
    ingested = ingest_exam_files(spark, data_dir, str(tmp_path)).collect()
    assert Counter(map(tuple, ingested)) == Counter(
        (file_id, *row) for file_id, (rows, _) in parsed.items() for row in rows
    )

    audit = {
        row.file_id: (row.n_rows or 0, row.n_rejected or 0)
        for row in audit_exam_files(spark, data_dir).collect()
    }
    assert audit == {
        file_id: (len(rows), n_rejected)
        for file_id, (rows, n_rejected) in parsed.items()
    }
    reason_counts = Counter(
        pq.read_table(tmp_path / "deliveries.parquet")["reason"].to_pylist()
    )
    assert reason_counts["too_many_fields"] == sum(
        n_rejected for _, n_rejected in parsed.values()
    )


def test_handles_edge_case_and_malformed_files(spark):
    rows = [
        (file_id, name, body) for file_id, (name, (body, _)) in enumerate(FILES.items())
    ] + [(9, "null.csv", None)]
    lines = explode_delivery_lines(
        create_local_dataframe(
            spark, rows, "file_id long, file_name string, body string"
        )
    )
    audit = sorted(audit_lines(lines).collect())
    assert [row.status for row in audit] == [status for _, status in FILES.values()] + [
        "empty"
    ]
    assert [row[2:] for row in audit[:3]] == [
        (";", True, 10, 0, 2),
        (",", False, 10, 1, 4),
        (None,) * 5,
    ]
    assert (
        Counter(row[1:] for row in ingest_lines(lines).rows.collect()) == EXPECTED_ROWS
    )


def test_large_stored_file_is_parsed_across_partitions(spark, many_ranges):
    body = "id;ap_hi;note\n" + "".join(f"{i};{i};{'x' * 40}\n" for i in range(30_000))
    files_df = create_local_dataframe(
        spark, [(1, "large.csv", body)], "file_id bigint, file_name string, body string"
    )
    parsed_df = ingest_lines(explode_delivery_lines(files_df)).rows.select(
        "ap_hi", F.spark_partition_id().alias("task")
    )
    actual = to_pandas(parsed_df, "ap_hi")
    assert list(actual.index) == list(range(30_000))
    assert actual.task.value_counts(normalize=True).max() < 0.5


def test_ingests_folder_with_csv_parquet_and_missing_files(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for name, (body, _) in FILES.items():
        (landing_dir / name).write_bytes(body.encode())
    pq.write_table(
        pa.table({"id": [1], "age": [7]}), landing_dir / "whole numbers.parquet"
    )
    pq.write_table(pa.table({"age": [" 8 "]}), landing_dir / "text.parquet")
    pq.write_table(
        pa.table({"age": pa.array([], pa.float64())}), landing_dir / "no rows.parquet"
    )
    pq.write_table(
        pa.table({"clinic": ["north"], "AGE": [9]}), landing_dir / "foreign.parquet"
    )
    (landing_dir / "_late").mkdir()
    pq.write_table(
        pa.table({"age": [9.0, float("nan")]}),
        landing_dir / "_late" / "_c.PARQUET",
        row_group_size=1,
    )

    report = ingest_exam_folder(
        spark, str(landing_dir), str(tmp_path), expected=["tabs.csv", "promised.csv"]
    ).collect()
    expected_parquet_rows = Counter(
        (age, *[None] * 11) for age in (7.0, 8.0, 9.0, None)
    )
    assert read_stored_records(tmp_path) == EXPECTED_ROWS + expected_parquet_rows
    assert {row.file_name: row.status for row in report} == {
        **{name: status for name, (_, status) in FILES.items()},
        **dict.fromkeys(
            ["whole numbers.parquet", "text.parquet", "_late/_c.PARQUET"], "ok"
        ),
        "foreign.parquet": "unknown_columns",
        "no rows.parquet": "empty",
        "promised.csv": "absent",
    }
    assert ("reordered.csv", "ok", 1, 4, 2, 100.5) in report and (
        "tabs.csv",
        "unknown_columns",
        0,
        0,
        0,
        0,
    ) in report
    assert pq.read_table(tmp_path / "deliveries.parquet" / "reason=too_many_fields")[
        "line"
    ].to_pylist() == ["1,2,3"]


@pytest.mark.parametrize("range_bytes", [5, 8_000])
def test_byte_range_reads_preserve_all_lines(spark, tmp_path, monkeypatch, range_bytes):
    monkeypatch.setattr(folders, "RANGE_BYTES", range_bytes)
    (tmp_path / "large.csv").write_text(
        "ap_hi;age\n" + "".join(f"120;{age}\r\n" for age in range(2000))
    )
    ingest_exam_folder(spark, f"{tmp_path}/large.csv", str(tmp_path))
    assert sorted(
        record[0] for record in read_stored_records(tmp_path).elements()
    ) == list(range(2000))


def test_corrupt_parquet_file_does_not_abort_ingestion(spark, tmp_path):
    (tmp_path / "in").mkdir()
    pq.write_table(pa.table({"ap_hi": [120]}), tmp_path / "in" / "whole.parquet")
    # Truncate the file to simulate an interrupted transfer.
    (tmp_path / "in" / "cut.parquet").write_bytes(
        (tmp_path / "in" / "whole.parquet").read_bytes()[:-20]
    )
    report = ingest_exam_folder(spark, f"{tmp_path}/in").collect()
    assert sorted(report) == [
        ("cut.parquet", "damaged", 0, 0, 0, 0),
        ("whole.parquet", "ok", 0, 1, 1, 120),
    ]


def test_empty_folder_returns_empty_report(spark, tmp_path):
    assert ingest_exam_folder(spark, str(tmp_path)).collect() == []


def test_missing_folder_raises_error(spark, tmp_path):
    with pytest.raises(MissingInputError):
        ingest_exam_folder(spark, str(tmp_path / "nowhere"))
