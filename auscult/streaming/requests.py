"""Streaming request scoring. A query opens the model registry at startup; restart it to pick up a new model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from auscult.catalog import job
from auscult.operators.execution import cached
from auscult.operators.scoring import answer_requests
from auscult.sources.packages import ModelRegistry
from auscult.sources.requests import REQUEST_SCHEMA, parse_payloads
from auscult.sources.storage import resolve_output_folder
from auscult.streaming.feeds import FileFeed, create_replay_feed
from auscult.streaming.tables import MergedTable, append_batch, read_committed_batches

RESPONSE_COLUMNS = ("request_id", "model_id", "probability", "prediction", "risk_group")
REJECTION_COLUMNS = ("request_id", "model_id", "status AS reason", "payload")


@job
def start_request_scoring(
    spark: SparkSession, feed: FileFeed, model_dir: str, output_dir: str
) -> StreamingQuery:
    """Score each request exactly once, writing responses to ``answers`` and rejected requests to ``set_aside``.

    The deduplication state retains every request id, since a redelivery may arrive at any time. State is stored in
    RocksDB unless the session configures another state store.
    """
    registry = ModelRegistry(spark, model_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df), cached(_score_requests(batch_df, registry)) as scored_df:
            append_batch(
                scored_df.where("status = 'ok'").select(*RESPONSE_COLUMNS),
                f"{output_dir}/answers",
                batch_id,
            )
            rejected_df = scored_df.where("status != 'ok'").selectExpr(
                *REJECTION_COLUMNS
            )
            append_batch(rejected_df, f"{output_dir}/set_aside", batch_id)

    requests_df = feed.read(spark, REQUEST_SCHEMA).select(
        "request_id", "model_id", "payload"
    )
    return feed.start(
        requests_df.dropDuplicates(["request_id"]), process_batch, output_dir
    )


@job
def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Replay the stored requests through :func:`start_request_scoring` and return all responses."""
    folder = resolve_output_folder(spark, output_dir, "request-stream")
    feed = create_replay_feed(spark, "score_requests", data_dir, folder)
    start_request_scoring(spark, feed, model_dir or data_dir, folder).awaitTermination()
    return read_committed_batches(spark, f"{folder}/answers")


@job
def start_latest_risk(
    spark: SparkSession, feed: FileFeed, model_dir: str, output_dir: str
) -> StreamingQuery:
    """Upsert each patient's risk from their latest valid request. An older request that arrives late has no effect."""
    registry = ModelRegistry(spark, model_dir)
    latest = F.struct("requested_at", *RESPONSE_COLUMNS).alias("latest")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = (
            _score_requests(batch_df, registry)
            .where("status = 'ok'")
            .select("patient_id", latest)
        )
        _latest_risk_table(output_dir).merge_batch(updates_df, batch_id)

    return feed.start(
        feed.read(spark, REQUEST_SCHEMA).where("patient_id IS NOT NULL"),
        process_batch,
        output_dir,
    )


def read_latest_risk(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read each patient's current risk and the id of the request that produced it."""
    return (
        _latest_risk_table(output_dir)
        .read(spark)
        .select("patient_id", "latest.*")
        .drop("requested_at")
    )


@job
def stream_latest_risk_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Replay the stored requests through :func:`start_latest_risk` and return every patient's current risk."""
    folder = resolve_output_folder(spark, output_dir, "risk-stream")
    feed = create_replay_feed(spark, "score_requests", data_dir, folder)
    start_latest_risk(spark, feed, model_dir or data_dir, folder).awaitTermination()
    return read_latest_risk(spark, folder)


def _score_requests(requests_df: DataFrame, registry: ModelRegistry) -> DataFrame:
    return answer_requests(
        parse_payloads(requests_df), registry.packages_for(requests_df)
    )


def _latest_risk_table(output_dir: str) -> MergedTable:
    return MergedTable(f"{output_dir}/latest_risk", ["patient_id"], {"latest": F.max})
