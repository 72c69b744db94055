"""Evaluation of saved models on labelled patient data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auscult.catalog import job
from auscult.clinical import SEED
from auscult.operators import bootstrap, curves, scoring
from auscult.operators.model_comparison import (
    compare_packages,
    compute_staged_losses,
    with_early_stopping,
)
from auscult.operators.summaries import create_local_dataframe, materialise_summary
from auscult.sources.packages import load_latest_package, load_packages
from auscult.sources.sinks import write_report
from auscult.sources.storage import resolve_output_folder
from auscult.sources.tables import read_labelled_features, read_table


@job
def evaluate_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    n_replicates: int = 500,
    seed: int = SEED,
) -> DataFrame:
    """Evaluate the latest model, with 95% bootstrap confidence intervals for AUC, Brier score and F1.

    Returns the metrics as a single row and also writes them to ``evaluation.json``.
    """
    package = load_latest_package(spark, model_dir or data_dir)
    scored = scoring.score_rows(
        read_labelled_features(spark, data_dir), package
    ).withColumnRenamed("target", "label")
    evaluation = bootstrap.evaluate(
        curves.score_distribution(scored),
        package.threshold,
        ("auc", "brier", "f1"),
        n_replicates,
        False,
        seed,
    )
    path = f"{resolve_output_folder(spark, output_dir, 'evaluation')}/evaluation.json"
    write_report(spark, path, {"model_info": package.info(), **evaluation.report()})

    row = {
        "model_id": package.model_id,
        "threshold": package.threshold,
        **evaluation.figures,
    }
    for metric, interval in evaluation.intervals.items():
        row |= {f"{metric}_low": interval.ci_low, f"{metric}_high": interval.ci_high}
    schema = ", ".join(
        f"{name} {'bigint' if isinstance(value, int) else 'double'}"
        for name, value in row.items()
    )
    return create_local_dataframe(spark, [row.values()], schema)


@job
def compare_saved_models(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Report each saved model's metrics and the number of predictions that differ from the latest model's."""
    packages = load_packages(spark, model_dir or data_dir)
    return compare_packages(read_labelled_features(spark, data_dir), packages)


@job
def boosting_loss_curve(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, patience: int = 40
) -> DataFrame:
    """Compute each saved model's loss per boosting iteration, and mark the early stopping point."""
    packages = load_packages(spark, model_dir or data_dir)
    losses = compute_staged_losses(read_labelled_features(spark, data_dir), packages)
    n_trees = (
        F.row_number()
        .over(Window.partitionBy("model_id").orderBy("tree_no", "tree_id"))
        .alias("n_trees")
    )
    trees = read_table(spark, model_dir or data_dir, "model_trees").select(
        "model_id", "tree_no", n_trees
    )
    return with_early_stopping(
        trees.join(losses, ["model_id", "n_trees"], "left"), patience
    ).drop("n_trees")


@job
def decision_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Compare the latest model's net benefit at its decision threshold with the treat-all baseline.

    The unweighted baseline equals the prevalence; the weighted baseline also penalises
    false positives. Writes ``decision_summary.json``.
    """
    package = load_latest_package(spark, model_dir or data_dir)
    scored = scoring.score_rows(
        read_labelled_features(spark, data_dir), package
    ).withColumnRenamed("target", "label")
    net_benefit = F.col("net_benefit")
    baseline = F.col("prevalence")
    weighted_baseline = F.col("treat_all_weighted")
    summary = materialise_summary(
        curves.net_benefit_curve(scored)
        .where(F.col("step_no") == curves.PERCENT_GRID.nearest(package.threshold))
        .select(
            F.lit(package.model_id).cast("bigint").alias("model_id"),
            "n_rows",
            F.lit(package.threshold).alias("threshold"),
            "prevalence",
            F.col("threshold").alias("grid_threshold"),
            "net_benefit",
            (net_benefit - baseline).alias("improvement"),
            (net_benefit > baseline).alias("is_useful"),
            (net_benefit - weighted_baseline).alias("improvement_weighted"),
            (net_benefit > weighted_baseline).alias("is_useful_weighted"),
        )
    )
    summary_row = summary.first()
    path = (
        f"{resolve_output_folder(spark, output_dir, 'decision')}/decision_summary.json"
    )
    write_report(
        spark,
        path,
        {"model_info": package.info(), "summary": summary_row and summary_row.asDict()},
    )
    return summary
