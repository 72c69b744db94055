"""Four-stage pipeline from raw exams to an evaluated model. Each stage reads the previous stage's saved output."""

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auscult.catalog import job
from auscult.clinical import RISK_FACTORS
from auscult.errors import InvalidInputError, MissingInputError
from auscult.models.binning import binned_rows
from auscult.models.boosting import BoostingSettings, BoostingTask, train_boosted
from auscult.models.package import Calibrator, new_package
from auscult.operators import calibration
from auscult.operators.scoring import raw_scores, score_rows
from auscult.operators.splitting import Split, split_rows
from auscult.operators.summaries import collect_summary
from auscult.plans.preparation.tables import process_exams
from auscult.plans.training.production import (
    CALIBRATION,
    TRAINING,
    development_layout,
    held_out_set,
    with_risk_bands,
    with_threshold,
)
from auscult.plans.training.splits import require_both_classes
from auscult.sources.packages import load_latest_package, save_package
from auscult.sources.sinks import read_report, write_parquet, write_report
from auscult.sources.storage import (
    checkpoint_dataframe,
    exists,
    fingerprint_files,
    is_write_complete,
    resolve_output_folder,
)
from auscult.sources.tables import read_exams

logger = logging.getLogger(__name__)

DEFAULT_SETTINGS = BoostingSettings(
    n_trees=400, max_depth=5, learning_rate=0.12, l2=5.0, patience=40
)


@job
def raw_exams_to_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Prepare, split, train and evaluate in one run, and return the scored held-out exams.

    Rerunning with the same ``output_dir`` resumes from the first incomplete stage. Raises ``InvalidInputError``
    if the exam files or settings used by the completed stages have changed.
    """
    folder = resolve_output_folder(spark, output_dir, "exams-to-model")
    exams = read_exams(spark, data_dir)
    _record_stage_dependencies(
        spark,
        folder,
        "input",
        fingerprint_files(spark, f"{data_dir}/exams.parquet"),
        "processed.parquet",
    )
    _record_stage_dependencies(
        spark, folder, "settings", asdict(settings), "splits.parquet"
    )
    stages = {
        "processed.parquet": lambda: run_preparation_stage(exams, folder),
        "splits.parquet": lambda: split_stage(spark, folder, settings.seed),
        "candidate/model_packages.parquet": lambda: run_training_stage(
            spark, folder, settings
        ),
        "predictions.parquet": lambda: run_evaluation_stage(
            spark, folder, settings.seed
        ),
    }
    resuming = True
    for final_output, run_stage in stages.items():
        resuming = resuming and is_write_complete(spark, f"{folder}/{final_output}")
        if resuming:
            logger.info("Keeping %s/%s from an earlier run", folder, final_output)
        else:
            run_stage()
    return _read_stage_output(spark, folder, "predictions.parquet")


def run_preparation_stage(exams: DataFrame, folder: str) -> None:
    """Write ``processed.parquet``. The outcome takes no part in imputation, so it cannot leak into features."""
    process_exams(exams.where("cardio IN (0, 1)"), folder, imputed_labels=RISK_FACTORS)


def split_stage(spark: SparkSession, folder: str, seed: int) -> None:
    """Split the processed exams and write ``splits.parquet``, partitioned by ``part``."""
    split = split_rows(
        _read_stage_output(spark, folder, "processed.parquet"),
        development_layout,
        key="id",
        seed=seed,
    )
    write_parquet(
        require_both_classes(split).rows,
        f"{folder}/splits.parquet",
        partition_by="part",
    )


def run_training_stage(
    spark: SparkSession, folder: str, settings: BoostingSettings
) -> None:
    """Fit the trees, beta calibrator and decision threshold, and save them to the ``candidate`` registry."""
    splits_df = _read_stage_output(spark, folder, "splits.parquet")
    layout = development_layout(
        dict(collect_summary(splits_df.groupBy("target").count()))
    )
    split = Split(splits_df, layout).restricted(*TRAINING, *CALIBRATION)
    with binned_rows(split, TRAINING, key="id") as binned:
        (result,) = train_boosted(
            binned, [BoostingTask(settings, TRAINING, CALIBRATION)]
        )

    scored_df = raw_scores(split.only(*CALIBRATION), {"boosted": result.ensemble})
    counts_df = checkpoint_dataframe(calibration.score_counts(scored_df))
    beta_params = calibration.fit_beta(counts_df).select("a", "b", "m").first()
    package = new_package(
        result.ensemble, Calibrator("beta", beta_params and tuple(beta_params))
    )
    save_package(
        spark, with_threshold(package, split.only(*CALIBRATION)), f"{folder}/candidate"
    )


def run_evaluation_stage(
    spark: SparkSession, folder: str, seed: int, n_replicates: int = 1000
) -> None:
    """Write ``metrics.json``, the ``model`` registry (including risk groups) and ``predictions.parquet``."""
    splits_df = _read_stage_output(spark, folder, "splits.parquet")
    candidate = load_latest_package(spark, f"{folder}/candidate")
    package, metrics = with_risk_bands(
        candidate, splits_df.where("part = 'test'"), n_replicates, seed
    )
    package = save_package(spark, package, f"{folder}/model")
    write_report(
        spark, f"{folder}/metrics.json", {"model_info": package.info(), **metrics}
    )
    predictions_df = score_rows(
        splits_df.where(~F.col("part").isin(*TRAINING)), package
    ).select(
        "id",
        F.col("target").cast("int"),
        held_out_set().alias("split_name"),
        F.col("score").alias("probability"),
        "threshold",
        "prediction",
    )
    write_parquet(predictions_df, f"{folder}/predictions.parquet")


def _record_stage_dependencies(
    spark: SparkSession, folder: str, name: str, values: dict, first_dependent: str
) -> None:
    """Record stage dependencies, raising if they change after the ``first_dependent`` output is complete."""
    path = f"{folder}/{name}.json"
    if not (
        exists(spark, path) and is_write_complete(spark, f"{folder}/{first_dependent}")
    ):
        write_report(spark, path, {name: values})
    elif read_report(spark, path)[name] != values:
        raise InvalidInputError(
            f"This run was started with the {name} in {path}; keep to that or use a new folder"
        )


def _read_stage_output(spark: SparkSession, folder: str, name: str) -> DataFrame:
    if not is_write_complete(spark, f"{folder}/{name}"):
        raise MissingInputError(
            f"{folder}/{name} is absent or unfinished; run the stage that writes it first"
        )
    return spark.read.parquet(f"{folder}/{name}")
