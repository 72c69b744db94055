"""Streaming aggregations that monitor exam data quality and model fairness."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from auscult.catalog import job
from auscult.clinical import DECISION_THRESHOLD, PRESSURES
from auscult.functions.classification import (
    CONFUSION_CELLS,
    confusion_counts,
    rates,
    squared_error,
)
from auscult.functions.columns import alias_columns
from auscult.functions.groups import standard_label
from auscult.operators.execution import cached
from auscult.operators.validation import is_implausible, is_incomplete, is_late
from auscult.sources.storage import resolve_output_folder
from auscult.sources.tables import (
    EXAM_SCHEMA,
    PREDICTION_SCHEMA,
    select_evaluable_rows,
    read_features,
)
from auscult.streaming.feeds import FileFeed, create_replay_feed
from auscult.streaming.tables import MergedTable

QUALITY_COUNTS = ("n_exams", "n_incomplete", "n_bad_pressure", "n_bad_body", "n_late")


@job
def start_quality_monitor(
    spark: SparkSession, feed: FileFeed, output_dir: str
) -> StreamingQuery:
    """Count incomplete, implausible and late records by exam date. Late records update the counts of past days."""
    exams_df = feed.read(spark, EXAM_SCHEMA)
    flags = {
        "n_exams": F.lit(True),
        "n_incomplete": is_incomplete(exams_df),
        "n_bad_pressure": is_implausible(PRESSURES) | (F.col("ap_hi") < F.col("ap_lo")),
        "n_bad_body": is_implausible(["height", "weight"]),
        "n_late": is_late(),
    }
    flagged_df = exams_df.select(
        _utc_date(F.coalesce("examined_at", "received_at")).alias("exam_date"),
        *[
            F.zeroifnull(flag.cast("bigint")).alias(name)
            for name, flag in flags.items()
        ],
    )
    return feed.start(
        flagged_df, _daily_quality_table(output_dir).merge_batch, output_dir
    )


def read_daily_quality(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current data quality counts for each day."""
    return _daily_quality_table(output_dir).read(spark)


@job
def stream_daily_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the stored exams through :func:`start_quality_monitor` and return the daily counts."""
    folder = resolve_output_folder(spark, output_dir, "quality-stream")
    start_quality_monitor(
        spark, create_replay_feed(spark, "exams", data_dir, folder), folder
    ).awaitTermination()
    return read_daily_quality(spark, folder)


@job
def start_fairness_monitor(
    spark: SparkSession,
    feed: FileFeed,
    data_dir: str,
    output_dir: str,
    threshold: float = DECISION_THRESHOLD,
) -> StreamingQuery:
    """Aggregate incoming outcomes by scoring week and by sex, which is looked up in the stored feature table.

    The lookup is read once at stream start and cached on the executors, so only the micro-batch is shuffled.
    """
    sex_lookup_df = _read_patient_sex_lookup(spark, data_dir).cache()
    week_start = F.trunc(_utc_date(F.col("scored_at")), "week").alias("week_start")
    sex = F.coalesce(standard_label("sex"), F.lit("Unknown")).alias("sex")
    agg_exprs = alias_columns(
        confusion_counts(threshold) | {"squared_error": F.sum(squared_error())}
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        joined_df = batch_df.join(sex_lookup_df, "patient_id", "left")
        _weekly_fairness_table(output_dir).merge_batch(
            joined_df.groupBy(week_start, sex).agg(*agg_exprs), batch_id
        )

    predictions_df = feed.read(spark, PREDICTION_SCHEMA).where("scored_at IS NOT NULL")
    return feed.start(
        select_evaluable_rows(predictions_df, "risk_score", "actual_disease"),
        process_batch,
        output_dir,
    )


def read_weekly_fairness(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current confusion counts, false negative rate, false positive rate and Brier score by week and sex."""
    metrics = rates("fnr", "fpr") | {
        "brier": F.expr("squared_error / (tp + fp + tn + fn)")
    }
    return (
        _weekly_fairness_table(output_dir)
        .read(spark)
        .withColumns(metrics)
        .drop("squared_error")
    )


@job
def stream_fairness_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the stored predictions through :func:`start_fairness_monitor` and return the weekly metrics."""
    folder = resolve_output_folder(spark, output_dir, "fairness-stream")
    feed = create_replay_feed(spark, "predictions", data_dir, folder)
    with cached(_read_patient_sex_lookup(spark, data_dir)):
        start_fairness_monitor(spark, feed, data_dir, folder).awaitTermination()
    return read_weekly_fairness(spark, folder)


def _read_patient_sex_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each patient's sex, partitioned and sorted by the join key ``patient_id``."""
    sex_lookup_df = read_features(spark, data_dir).select("patient_id", "sex")
    return sex_lookup_df.repartition("patient_id").sortWithinPartitions("patient_id")


def _utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))


def _daily_quality_table(output_dir: str) -> MergedTable:
    return MergedTable(
        f"{output_dir}/daily_quality",
        ["exam_date"],
        dict.fromkeys(QUALITY_COUNTS, F.sum),
    )


def _weekly_fairness_table(output_dir: str) -> MergedTable:
    agg_funcs = dict.fromkeys([*CONFUSION_CELLS, "squared_error"], F.sum)
    return MergedTable(
        f"{output_dir}/weekly_fairness", ["week_start", "sex"], agg_funcs
    )
