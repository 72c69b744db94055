"""End-to-end preprocessing pipelines that prepare a table for training."""

import logging
import posixpath
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType, StringType

from auscult.catalog import job
from auscult.clinical import LABEL_COLUMNS, SCORES
from auscult.errors import InvalidInputError
from auscult.functions.columns import columns_by_name
from auscult.operators import cleaning, features, outliers
from auscult.operators.imputation import (
    ChainedImputer,
    fill_missing,
    fit_chained_imputer,
    fit_modes,
)
from auscult.operators.profiling import missing_count_aggregates, build_shape_report
from auscult.operators.quantiles import (
    QUARTILES,
    compute_order_statistics,
    interpolation_ranks,
)
from auscult.operators.scaling import ColumnScale, Scaler
from auscult.operators.summaries import ObservedMetrics
from auscult.operators.validation import Validation
from auscult.plans.preparation.cleaning import clean_and_write_exams
from auscult.session import CODEGEN_DEFAULTS, defaults
from auscult.sources.sinks import write_parquet, write_report
from auscult.sources.storage import resolve_output_folder, scratch_folder
from auscult.sources.tables import read_exams, read_features, read_zone, require_rows

logger = logging.getLogger(__name__)


@job
def build_processed_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Transform raw exams into model inputs: deduplicate, repair, impute, derive features and encode.

    Writes ``processed.parquet``, and ``processing.json`` with the cleaning metrics and fitted parameters.
    """
    return process_exams(
        read_exams(spark, data_dir),
        resolve_output_folder(spark, output_dir, "processed"),
    )


def process_exams(
    exams: DataFrame, folder: str, imputed_labels: Sequence[str] = LABEL_COLUMNS
) -> DataFrame:
    """Run the :func:`build_processed_table` pipeline on any DataFrame of raw exams. The table is written last."""
    with scratch_folder(exams.sparkSession) as scratch_dir:
        cleaned, report = clean_and_write_exams(exams, scratch_dir)
        imputed, imputer = features.impute_records(cleaned, imputed_labels)
        validation = Validation(imputed, without_gaps=imputer.columns)
        with defaults(exams.sparkSession, CODEGEN_DEFAULTS):
            unscaled = write_parquet(
                features.build_unscaled_features(validation.rows),
                f"{scratch_dir}/unscaled.parquet",
            )
        report |= {
            "validation": validation.require_passed(),
            "imputer": asdict(imputer),
        }

        scaler = features.fit_score_scaler(unscaled)
        write_report(
            exams.sparkSession,
            f"{folder}/processing.json",
            report | {"scaler": scaler.to_dict()},
        )
        return write_parquet(scaler.transform(unscaled), f"{folder}/processed.parquet")


@dataclass(frozen=True)
class PreparationOptions:
    """Numeric ('chained', 'median') and string ('mode', 'none') imputation strategies, and the IQR capping factor."""

    number_fill: str = "chained"
    text_fill: str = "mode"
    iqr_factor: float = outliers.DEFAULT_IQR_FACTOR

    def __post_init__(self):
        if self.number_fill not in ("chained", "median") or self.text_fill not in (
            "mode",
            "none",
        ):
            raise InvalidInputError(
                "Numbers are filled by 'chained' or 'median', and text by 'mode' or 'none'"
            )
        if not self.iqr_factor >= 0:
            raise InvalidInputError("The IQR factor must not be negative")


@job
def prepare_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: PreparationOptions = PreparationOptions(),
    unscaled: Sequence[str] = SCORES,
) -> DataFrame:
    """Impute missing values in the feature table, cap outliers and scale all but the ``unscaled`` columns.

    Writes ``prepared.parquet``, ``parameters.json`` and ``quality.json``.
    """
    table = require_rows(read_features(spark, data_dir), "patient_features")
    return prepare_table(
        table, resolve_output_folder(spark, output_dir, "prepared"), options, unscaled
    )


@job
def prepare_zone_file(
    spark: SparkSession,
    data_dir: str,
    zone: str,
    file_name: str,
    output_dir: str | None = None,
    options: PreparationOptions = PreparationOptions(),
    unscaled: Sequence[str] = SCORES,
) -> DataFrame:
    """Run the :func:`prepare_feature_table` pipeline on any Parquet or CSV table in the raw or processed zone.

    By default, the outputs for ``name.csv`` are written to the ``name_prepared`` folder in the processed zone.
    """
    folder = (
        output_dir
        or f"{data_dir}/processed/{posixpath.splitext(file_name)[0]}_prepared"
    )
    return prepare_table(
        read_zone(spark, data_dir, zone, file_name), folder, options, unscaled
    )


def prepare_table(
    table: DataFrame,
    folder: str,
    options: PreparationOptions = PreparationOptions(),
    unscaled: Sequence[str] = SCORES,
    keys: Sequence[str] = ("id", "patient_id"),
    label: str = "target",
) -> DataFrame:
    """Impute, cap and scale the numeric columns of a table, and impute its string columns.

    Key columns are not modified. A numeric label is used as an imputation predictor but is returned unchanged.
    """
    spark = table.sparkSession
    numeric_columns, string_columns = (
        [
            field.name
            for field in table.schema
            if isinstance(field.dataType, data_type) and field.name not in keys
        ]
        for data_type in (NumericType, StringType)
    )
    feature_columns = [column for column in numeric_columns if column != label]
    imputer = _fit_imputer(table, numeric_columns, options.number_fill)
    modes = fit_modes(table, string_columns if options.text_fill == "mode" else [])
    imputed = fill_missing(imputer.transform(table, outputs=feature_columns), modes)

    capped_metrics = ObservedMetrics()
    missing_metrics = ObservedMetrics()
    with scratch_folder(spark) as scratch_dir:
        imputed = write_parquet(
            cleaning.coerce_numeric(imputed, feature_columns),
            f"{scratch_dir}/filled.parquet",
        )
        caps, scaler = _fit_caps_and_scaler(
            imputed, feature_columns, unscaled, options.iqr_factor
        )
        scaled = scaler.transform(
            outliers.apply_caps(
                capped_metrics.watch(imputed, outliers.capped_count_aggregates(caps)),
                caps,
            )
        )
        prepared = write_parquet(
            missing_metrics.watch(scaled, missing_count_aggregates(scaled)),
            f"{folder}/prepared.parquet",
        )

    bounds = {
        column: (fences.lower, fences.upper)
        for column, fences in caps.items()
        if fences.lower is not None
    }
    parameters = {
        "imputer": asdict(imputer),
        "modes": modes,
        "caps": bounds,
        "scaler": scaler.to_dict(),
    }
    write_report(spark, f"{folder}/parameters.json", parameters)
    capped_counts = {
        "total": sum(capped_metrics.result().values()),
        "by_column": capped_metrics.result(),
    }
    write_report(
        spark,
        f"{folder}/quality.json",
        build_shape_report(prepared, **missing_metrics.result())
        | {"capped_values": capped_counts},
    )
    return prepared


def _fit_caps_and_scaler(
    imputed: DataFrame,
    columns: Sequence[str],
    unscaled: Sequence[str],
    iqr_factor: float,
) -> tuple[dict[str, outliers.Fences], Scaler]:
    """Fit IQR caps and a robust scaler from one set of order statistics.

    Capping preserves sort order, so the same ranks give a column's quartiles before and after capping.
    """
    caps, scales = {}, {}
    order_stats = compute_order_statistics(
        imputed,
        columns_by_name(columns),
        lambda _, size: interpolation_ranks(QUARTILES.values(), size),
    )
    for column, stats in order_stats.items():
        bounds = caps[column] = outliers.Fences.around(
            stats.quartiles(), iqr_factor
        ).as_caps()
        if bounds.lower is not None:
            stats = stats.clipped(bounds.lower, bounds.upper)
        if column not in unscaled:
            scales[column] = ColumnScale.robust(stats)
    return caps, Scaler(scales)


def _fit_imputer(
    table: DataFrame, columns: Sequence[str], strategy: str
) -> ChainedImputer:
    if strategy == "chained":
        try:
            return fit_chained_imputer(table, columns)
        except np.linalg.LinAlgError as error:
            logger.warning(
                "Chained regressions failed (%s); filling with medians instead", error
            )
    return fit_chained_imputer(table, columns, max_sweeps=0)
