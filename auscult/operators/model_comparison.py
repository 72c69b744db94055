"""Compare saved models on the same labelled data, overall and per boosting stage. Each comparison takes one scan."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auscult.clinical import FEATURES
from auscult.functions.arrays import logistic_loss, to_matrix
from auscult.functions.classification import squared_error
from auscult.functions.columns import safe_divide, explode_records
from auscult.models.package import ModelPackage
from auscult.operators.reshaping import complete_key_combinations
from auscult.operators.scoring import probabilities_column, risk_group_of


def compare_packages(
    labelled_df: DataFrame, packages: Sequence[ModelPackage]
) -> DataFrame:
    """Compute each package's evaluation metrics and count its disagreements with the last package."""
    predictions = []
    for index, package in enumerate(packages):
        score = F.get("scores", index)
        flagged = score >= package.threshold
        risk_group = risk_group_of(score, package.bands)
        predictions.append(
            {
                "model_id": package.model_id,
                "score": score,
                "flagged": flagged,
                "risk_group": risk_group,
            }
        )

    latest_columns = [
        predictions[-1][name].alias(f"newest_{name}")
        for name in ("flagged", "risk_group")
    ]
    flagged = F.col("flagged")
    diseased = F.col("target") == 1
    metrics_df = (
        labelled_df.withColumn("scores", probabilities_column(packages))
        .select("target", *latest_columns, explode_records(predictions))
        .groupBy(F.col("model_id").cast("bigint").alias("model_id"))
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("score").alias("mean_probability"),
            F.avg(squared_error(label="target")).alias("brier"),
            safe_divide(F.count_if(flagged & diseased), F.count_if(diseased)).alias(
                "sensitivity"
            ),
            safe_divide(F.count_if(~flagged & ~diseased), F.count_if(~diseased)).alias(
                "specificity"
            ),
            F.count_if(flagged != F.col("newest_flagged")).alias("n_other_prediction"),
            F.count_if(F.col("risk_group") != F.col("newest_risk_group")).alias(
                "n_other_group"
            ),
        )
    )
    all_models = {"model_id": [package.model_id for package in packages]}
    return complete_key_combinations(
        metrics_df, all_models, zero=["n_rows", "n_other_prediction", "n_other_group"]
    )


def compute_staged_losses(
    labelled_df: DataFrame, packages: Sequence[ModelPackage]
) -> DataFrame:
    """Compute the mean uncalibrated ``log_loss`` of each package using its first ``n_trees`` trees."""

    def sum_batch_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = to_matrix([batch["target"]])[0]
            for package in packages:
                features = package.completed(
                    to_matrix([batch[name] for name in package.feature_names])
                )
                margins = np.full(batch.num_rows, package.ensemble.bias)
                loss_sums = []
                for tree in package.ensemble.trees:
                    margins += tree.predict(features)
                    loss_sums.append(logistic_loss(margins, labels).sum())
                losses = pa.array([loss_sums], pa.list_(pa.float64()))
                yield pa.record_batch(
                    {
                        "model_id": [package.model_id],
                        "n": [batch.num_rows],
                        "losses": losses,
                    }
                )

    return (
        labelled_df.select("target", *FEATURES)
        .mapInArrow(sum_batch_losses, "model_id bigint, n bigint, losses array<double>")
        .select("model_id", "n", F.posexplode("losses").alias("position", "loss"))
        .groupBy("model_id", (F.col("position") + 1).alias("n_trees"))
        .agg((F.sum("loss") / F.sum("n")).alias("log_loss"))
    )


def with_early_stopping(losses_df: DataFrame, patience: int) -> DataFrame:
    """Flag the stages that training would have ``reached`` with this patience, and the best among them."""
    n_trees = F.col("n_trees")
    best_stage = F.col("best")
    model_window = Window.partitionBy("model_id")
    previous_min_loss = F.min("log_loss").over(
        model_window.orderBy(n_trees).rowsBetween(Window.unboundedPreceding, -1)
    )
    stop_stage = F.min(F.when(n_trees - best_stage >= patience, n_trees)).over(
        model_window
    )
    return (
        losses_df.withColumn(
            "improves", (n_trees == 1) | (F.col("log_loss") < previous_min_loss)
        )
        .withColumn(
            "best",
            F.max(F.when(F.col("improves"), n_trees)).over(
                model_window.orderBy(n_trees)
            ),
        )
        .withColumn("reached", n_trees <= F.coalesce(stop_stage, n_trees))
        .withColumn(
            "is_best",
            n_trees == F.max(F.when(F.col("reached"), best_stage)).over(model_window),
        )
        .drop("improves", "best")
    )
