"""Score batch and single-record requests."""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from auscult.catalog import job
from auscult.operators.scoring import answer_requests, nested_responses
from auscult.operators.summaries import create_local_dataframe
from auscult.sources.packages import ModelRegistry
from auscult.sources.requests import parse_payloads, read_distinct_requests
from auscult.sources.sinks import write_json, write_parquet
from auscult.sources.storage import resolve_output_folder


@job
def score_request_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Return a probability, prediction and risk group for each request, or the reason it could not be scored.

    Writes the flat ``answers.parquet`` and the nested ``responses.json``.
    """
    requests_df = read_distinct_requests(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "answers")
    packages = ModelRegistry(spark, model_dir or data_dir).packages_for(requests_df)
    results_df = answer_requests(parse_payloads(requests_df).drop("payload"), packages)
    saved_df = write_parquet(results_df, f"{folder}/answers.parquet")
    write_json(nested_responses(saved_df, packages), f"{folder}/responses.json")
    return saved_df


@job
def score_record(
    spark: SparkSession, model_dir: str, record: Mapping, model_id: int | None = None
) -> dict:
    """Return the nested response for one patient. Reuses the batch code path so that results always match."""
    payload = json.loads(
        json.dumps(dict(record), default=str), parse_constant=lambda _: None
    )
    request_df = create_local_dataframe(
        spark,
        [(0, model_id, json.dumps(payload))],
        "request_id long, model_id long, payload string",
    )
    packages = ModelRegistry(spark, model_dir).packages_for(request_df)
    response_df = nested_responses(
        answer_requests(parse_payloads(request_df), packages), packages
    )
    return response_df.drop("request_id").first().asDict(recursive=True)
