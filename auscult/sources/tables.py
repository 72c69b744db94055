"""Generic table readers, and readers for the valid rows of the input tables that most jobs use."""

import posixpath
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auscult.clinical import EXAM_COLUMNS, FEATURES, LABEL_COLUMNS, MEASURES
from auscult.errors import InvalidInputError, MissingInputError
from auscult.functions.columns import all_of, is_finite
from auscult.functions.parsing import parse_decimal
from auscult.sources.storage import exists

ZONES = ("raw", "processed")

# Missing-value tokens used by spreadsheets, databases and statistics tools.
MISSING_TOKENS = (
    *(
        "",
        "NA",
        "N/A",
        "n/a",
        "null",
        "NULL",
        "None",
        "NaN",
        "nan",
        "-NaN",
        "-nan",
        "<NA>",
    ),
    *("#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"),
)

EXAM_SCHEMA = """
    id bigint, age int, gender int, height double, weight double, ap_hi int, ap_lo int, cholesterol int,
    gluc int, smoke int, alco int, active int, cardio int, clinic_id bigint, examined_at timestamp,
    received_at timestamp
"""
PREDICTION_SCHEMA = "patient_id bigint, risk_score double, actual_disease int, clinic_id bigint, scored_at timestamp"


def read_file(
    spark: SparkSession, path: str, required_columns: Iterable[str] = ()
) -> DataFrame:
    """Read a Parquet or CSV file or folder, choosing the format from the path suffix.

    The CSV delimiter is a semicolon if the header contains one, and a comma otherwise. In CSV input,
    ``MISSING_TOKENS`` become null, and a column is inferred as numeric if all its non-null values are numbers.
    """
    if not exists(spark, path):
        raise MissingInputError(f"No table at {path}")
    suffix = posixpath.splitext(path.rstrip("/"))[1].lower()
    if suffix == ".parquet":
        df = spark.read.parquet(path)
    elif suffix == ".csv":
        df = _infer_and_cast_types(_read_csv_as_strings(spark, path))
    else:
        raise InvalidInputError(
            f"Unsupported format '{suffix}' of {path}: expected .parquet or .csv"
        )
    require_columns(df, required_columns, path)
    return df


def read_zone(spark: SparkSession, root: str, zone: str, file_name: str) -> DataFrame:
    """Read a non-empty table from the raw or the processed zone under ``root``."""
    if zone not in ZONES:
        raise InvalidInputError(
            f"Unknown zone '{zone}': expected one of {', '.join(ZONES)}"
        )
    path = f"{root}/{zone}/{file_name}"
    return require_rows(read_file(spark, path), path)


def read_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    required_columns: Iterable[str] = (),
) -> DataFrame:
    """Read the table ``<data_dir>/<table_name>.parquet``."""
    return read_file(spark, f"{data_dir}/{table_name}.parquet", required_columns)


def require_columns(
    df: DataFrame, required_columns: Iterable[str], source: str
) -> None:
    """Raise ``InvalidInputError`` if any required columns are missing, listing all of them."""
    actual_columns = set(df.columns)
    missing_columns = [
        column for column in required_columns if column not in actual_columns
    ]
    if missing_columns:
        raise InvalidInputError(
            f"{source} lacks the columns {', '.join(missing_columns)}"
        )


def require_rows(df: DataFrame, source: str) -> DataFrame:
    """Return the DataFrame unchanged, or raise ``InvalidInputError`` if it is empty."""
    if df.isEmpty():
        raise InvalidInputError(f"{source} has no rows")
    return df


def drop_id(df: DataFrame) -> DataFrame:
    """Drop the ``id`` column, matching its name case-insensitively."""
    return df.drop(*[column for column in df.columns if column.lower() == "id"])


def read_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw examination records."""
    return read_table(spark, data_dir, "exams", ("id", *EXAM_COLUMNS))


def read_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the decoded patient records, before imputation and feature engineering."""
    columns = ("patient_id", *MEASURES, *LABEL_COLUMNS)
    return read_table(spark, data_dir, "cohort", columns).select(*columns)


def read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the patient feature table, including unlabelled rows."""
    return read_table(
        spark, data_dir, "patient_features", ("patient_id", *FEATURES, "target")
    )


def read_labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feature rows that have a binary label."""
    return read_features(spark, data_dir).where("target IN (0, 1)")


def read_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled feature rows that have no missing or non-finite features."""
    return read_labelled_features(spark, data_dir).where(
        all_of(map(is_finite, FEATURES))
    )


def read_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the predictions that can be evaluated, with the columns ``score`` and ``label``."""
    predictions_df = read_table(
        spark, data_dir, "predictions", ("patient_id", "risk_score", "actual_disease")
    )
    return select_evaluable_rows(predictions_df, "risk_score", "actual_disease")


def read_patient_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join :func:`read_outcomes` to the patient features, which are null for unmatched patients."""
    return read_outcomes(spark, data_dir).join(
        read_features(spark, data_dir).drop("target"), "patient_id", "left"
    )


def read_candidate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the candidate model scores that can be evaluated, with the columns ``score`` and ``label``."""
    scores_df = read_table(
        spark,
        data_dir,
        "candidate_scores",
        ("model_name", "holdout", "base_score", "target"),
    )
    return select_evaluable_rows(scores_df, "base_score", "target")


def select_evaluable_rows(df: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """Keep rows with a score in [0, 1] and a binary label, renaming those columns to ``score`` and ``label``."""
    valid_df = df.where(
        F.col(score_col).between(0.0, 1.0) & F.col(label_col).isin(0, 1)
    )
    return valid_df.withColumnsRenamed({score_col: "score", label_col: "label"})


def _read_csv_as_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read all CSV columns as strings. Files remain splittable unless a quoted field spans multiple lines."""
    lines_df = spark.read.text(path).where("value != ''")
    header = lines_df.first()
    delimiter = ";" if header and ";" in header.value else ","
    is_multiline = not lines_df.where(
        F.regexp_count("value", F.lit('"')) % 2 == 1
    ).isEmpty()
    return spark.read.csv(
        path, sep=delimiter, header=True, escape='"', multiLine=is_multiline
    )


def _infer_and_cast_types(df: DataFrame) -> DataFrame:
    """Replace missing-value tokens with null and cast each column to the narrowest type that fits its values."""
    if not df.columns:
        return df
    types = ("bigint", "double", "string")
    renamed_df = df.toDF(*(f"_{i}" for i in range(len(df.columns))))
    columns = [
        F.when(~F.col(name).isin(*MISSING_TOKENS), F.col(name))
        for name in renamed_df.columns
    ]

    def infer_type_index(column: Column) -> Column:
        is_integer = (
            column.rlike(r"^ *[+-]?\d+ *$") & column.try_cast("bigint").isNotNull()
        )
        is_numeric = parse_decimal(column).isNotNull() | column.rlike(
            "(?i)^[+-]?inf(inity)?$"
        )
        return F.when(is_integer, 0).when(is_numeric, 1).when(column.isNotNull(), 2)

    type_indices = renamed_df.agg(
        *(F.coalesce(F.max(infer_type_index(col)), F.lit(1)) for col in columns)
    ).first()
    return renamed_df.select(
        *(col.cast(types[i]) for col, i in zip(columns, type_indices))
    ).toDF(*df.columns)
