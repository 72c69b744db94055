"""Tests for file readers, their error messages, and output and checkpoint locations."""

from types import SimpleNamespace

import pytest

from auscult.errors import (
    AuscultError,
    InvalidInputError,
    MissingInputError,
    SizeLimitError,
)
from auscult.operators.summaries import collect_summary
from auscult.plans.preparation.ingestion import convert_raw_file
from auscult.plans.preparation.tables import PreparationOptions, prepare_zone_file
from auscult.sources.storage import (
    CHECKPOINT_SETTING,
    RESULTS_SETTING,
    resolve_output_folder,
    get_shared_folder,
)
from auscult.sources.tables import read_file, read_zone


@pytest.mark.parametrize("separator", [";", ","])
def test_convert_raw_file_infers_types_and_drops_id(spark, tmp_path, separator):
    (tmp_path / "visits.csv").write_text(
        "ID;age;weight\n1;18000;70.5\n".replace(";", separator)
    )
    converted_df = convert_raw_file(
        spark, str(tmp_path), "visits.csv", f"{tmp_path}/new/folder"
    )
    assert [row.asDict() for row in converted_df.collect()] == [
        {"age": 18000, "weight": 70.5}
    ]


def test_na_tokens_become_null_before_type_inference(spark, tmp_path):
    lines = [
        "n,bmi,a.note,blank",
        'NA,22.5," é ",',
        '2,"N/A",null,NaN',
        '-3,-inf,"two',
        'lines",""',
        "4,#N/A,na,None",
    ]
    (tmp_path / "gaps.csv").write_text("\n".join(lines), encoding="utf-8")
    df = read_file(spark, f"{tmp_path}/gaps.csv")
    assert df.dtypes == [
        ("n", "bigint"),
        ("bmi", "double"),
        ("a.note", "string"),
        ("blank", "double"),
    ]
    assert list(zip(*df.collect())) == [
        (None, 2, -3, 4),
        (22.5, None, float("-inf"), None),
        (" é ", None, "two\nlines", "na"),
        (None,) * 4,
    ]


def test_preparation_options_are_applied(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "few.csv").write_text(
        "id,bmi,target\n1,10,b\n2,20,a\n3,NA,NA\n4,30,b\n5,90,a\n"
    )
    options = PreparationOptions(number_fill="median", iqr_factor=0.5)
    prepared_df = prepare_zone_file(
        spark, str(tmp_path), "raw", "few.csv", options=options, unscaled=["bmi"]
    )
    assert sorted(prepared_df.collect()) == [
        (1, 15, "b"),
        (2, 20, "a"),
        (3, 25, "a"),
        (4, 30, "b"),
        (5, 35, "a"),
    ]
    assert (
        tmp_path / "processed" / "few_prepared" / "prepared.parquet" / "_SUCCESS"
    ).exists()


@pytest.mark.parametrize(
    "zone, file_name, error, message",
    [
        ("staging", "header.csv", InvalidInputError, "Unknown zone"),
        ("raw", "absent.csv", MissingInputError, "No table"),
        ("raw", "header.csv", InvalidInputError, "no rows"),
        ("raw", "header.txt", InvalidInputError, "Unsupported format"),
    ],
)
def test_read_zone_raises_on_invalid_or_missing_input(
    spark, tmp_path, zone, file_name, error, message
):
    (tmp_path / "raw").mkdir()
    for name in ("header.csv", "header.txt"):
        (tmp_path / "raw" / name).write_text("age,weight\n")
    with pytest.raises(error, match=message):
        read_zone(spark, str(tmp_path), zone, file_name)


def test_error_lists_all_missing_columns(spark, small_dir):
    with pytest.raises(InvalidInputError, match="lacks the columns beds, wards"):
        read_file(spark, f"{small_dir}/clinics.parquet", ["beds", "area", "wards"])


def test_outputs_default_to_unique_paths_under_shared_folder(spark):
    first, second = (resolve_output_folder(spark, None, "job") for _ in range(2))
    assert first != second and spark.conf.get(CHECKPOINT_SETTING) in first


def test_cluster_stores_results_separately_from_checkpoints():
    conf = {"spark.sql.warehouse.dir": "/warehouse", CHECKPOINT_SETTING: "/scratch"}
    cluster_session = SimpleNamespace(
        conf=conf, sparkContext=SimpleNamespace(master="yarn")
    )
    assert resolve_output_folder(cluster_session, None, "job").startswith("/warehouse/")
    conf[RESULTS_SETTING] = "/results"
    assert resolve_output_folder(cluster_session, None, "job").startswith(
        "/results/job-"
    )


def test_shared_folder_uses_checkpoint_setting(spark, tmp_path):
    other_session = SimpleNamespace(
        conf={CHECKPOINT_SETTING: str(tmp_path)},
        sparkContext=spark.sparkContext,
        _jvm=spark._jvm,
        _jsc=spark._jsc,
    )
    assert get_shared_folder(other_session) == get_shared_folder(other_session)
    assert str(tmp_path) in get_shared_folder(other_session)
    assert spark.conf.get(CHECKPOINT_SETTING) in get_shared_folder(spark)


def test_cluster_requires_configured_shared_folder():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(AuscultError, match=CHECKPOINT_SETTING):
        get_shared_folder(cluster_session)


def test_oversized_summary_raises_instead_of_truncating(spark):
    assert len(collect_summary(spark.range(3), limit=3)) == 3
    with pytest.raises(SizeLimitError):
        collect_summary(spark.range(4), limit=3)
