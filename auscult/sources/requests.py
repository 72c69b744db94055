"""Read and parse scoring requests. Any feature in a JSON payload may be missing, quoted or invalid."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auscult.clinical import FEATURES, REQUEST_DEFAULTS
from auscult.functions.columns import evaluate_once, count_true, is_missing
from auscult.functions.parsing import (
    parse_decimal,
    is_json_object,
    json_body,
    parse_json_envelope,
)
from auscult.operators.imputation import fill_missing
from auscult.sources.tables import read_table

REQUEST_SCHEMA = "request_id bigint, patient_id bigint, clinic_id bigint, model_id bigint, requested_at timestamp, payload string"


def read_distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read scoring requests and deduplicate repeated deliveries."""
    columns = ("request_id", "model_id", "payload")
    return (
        read_table(spark, data_dir, "score_requests", columns)
        .select(*columns)
        .distinct()
    )


def parse_payloads(requests_df: DataFrame) -> DataFrame:
    """Parse payloads into numeric feature columns and a ``readable`` flag that is true for JSON objects."""
    payload = F.col("payload")
    envelope = F.col("envelope")
    body = json_body(envelope)
    return (
        requests_df.withColumn(
            "envelope", evaluate_once(parse_json_envelope(payload, FEATURES))
        )
        .withColumn("readable", is_json_object(envelope, payload))
        .withColumns({feature: parse_decimal(body[feature]) for feature in FEATURES})
        .drop("envelope")
    )


def with_defaults(
    parsed_df: DataFrame, defaults: Mapping[str, float] = REQUEST_DEFAULTS
) -> DataFrame:
    """Fill missing features with their defaults and record the number filled in ``n_defaulted``."""
    return fill_missing(
        parsed_df.withColumn("n_defaulted", count_true(map(is_missing, defaults))),
        defaults,
    )
