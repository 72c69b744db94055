"""Test the physical plan properties that keep the corpus operators efficient and safe at scale."""

import re
from pathlib import Path

import pytest

from auscult.llm import queries
from auscult.llm.tables import scratch_tables
from auscult.llm.urls import N_FEATURES, UrlModel, classify_urls


@pytest.fixture
def steps(capsys):
    def get_plan_operators(df):
        df.explain("formatted")
        return " ".join(
            re.findall(r"^\(\d+\) (\w+)", capsys.readouterr().out, re.MULTILINE)
        )

    return get_plan_operators


@pytest.mark.parametrize(
    "query",
    [queries.document_licenses, queries.pseudonymised_documents, queries.source_mix],
)
def test_sql_operators_avoid_python_udfs(spark, small_dir, steps, query):
    assert not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", steps(query(spark, small_dir))
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.pseudonymised_documents,
        queries.token_digests,
        queries.document_languages,
    ],
)
def test_per_document_operators_do_not_shuffle(spark, small_dir, steps, query):
    assert "Exchange" not in steps(query(spark, small_dir))


def test_url_classification_is_projection_only(spark, small_dir, steps):
    pages = spark.read.parquet(f"{small_dir}/pages.parquet")
    model = UrlModel([0.5] * N_FEATURES, 0.0)
    assert set(steps(classify_urls(pages, model, queries.URL_RULES)).split()) == {
        "Scan",
        "ColumnarToRow",
        "Project",
    }


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with scratch_tables(spark) as checkpoint:
        (path,) = (
            Path(uri.removeprefix("file://"))
            for uri in checkpoint(spark.range(0, 3, 1, 1)).inputFiles()
        )
        assert (
            path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and path.exists()
        )
    assert not path.exists()
