"""Feature engineering for decoded patient records: imputation, label encoding, BMI and four risk scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auscult.clinical import (
    CLINICAL_RANGES,
    FEATURES,
    LABEL_COLUMNS,
    MEASURES,
    PRESSURES,
    SCORES,
    STANDARD_LABELS,
)
from auscult.functions import risk_scores
from auscult.functions.columns import (
    all_of,
    columns_by_name,
    decode,
    encode,
    count_true,
    is_finite,
)
from auscult.operators.imputation import (
    ChainedImputer,
    fill_missing,
    fit_chained_imputer,
    fit_medians,
)
from auscult.operators.scaling import Scaler, fit_scaler
from auscult.operators.validation import nullify_out_of_range

# For the imputation regressions, each label is encoded as its index in alphabetical order.
_ALPHABETICAL_LABELS = {
    name: sorted(labels) for name, labels in STANDARD_LABELS.items()
}


def encode_as_numeric(records_df: DataFrame) -> DataFrame:
    """Convert decoded records to numeric values. Out-of-range measures and non-standard labels become null."""
    code_exprs = {
        name: encode(name, labels) for name, labels in _ALPHABETICAL_LABELS.items()
    }
    return nullify_out_of_range(records_df).withColumns(code_exprs)


def impute_records(
    records_df: DataFrame, label_cols: Sequence[str] = LABEL_COLUMNS
) -> tuple[DataFrame, ChainedImputer]:
    """Impute the measures and ``label_cols`` of decoded records by chained regression, within their valid ranges.

    Returns the records, with each row's missing value count in ``n_imputed``, and the fitted imputer. To avoid
    target leakage, exclude ``target`` from ``label_cols`` when the imputed rows will be used to evaluate a model.
    """
    numeric_df = encode_as_numeric(records_df)
    columns = (*MEASURES, *label_cols)
    code_ranges = {name: (0.0, len(STANDARD_LABELS[name]) - 1.0) for name in label_cols}
    imputer = fit_chained_imputer(numeric_df, columns, CLINICAL_RANGES | code_ranges)
    imputed_df = imputer.transform(
        numeric_df.withColumn("n_imputed", count_true(map(F.isnull, columns)))
    )
    label_exprs = {
        name: decode(F.rint(name), labels)
        for name, labels in _ALPHABETICAL_LABELS.items()
    }
    return imputed_df.withColumns(label_exprs), imputer


def with_model_codes(records_df: DataFrame) -> DataFrame:
    """Replace standard labels with model codes, and any other value with null."""
    return records_df.withColumns(
        {
            name: encode(name, labels).cast("tinyint")
            for name, labels in STANDARD_LABELS.items()
        }
    )


def with_bmi(records_df: DataFrame, fill: bool = False) -> DataFrame:
    """Add a ``bmi`` column. If ``fill`` is set, impute the median where it cannot be computed."""
    records_df = records_df.withColumn("bmi", risk_scores.body_mass_index())
    return (
        fill_missing(records_df, fit_medians(records_df, ["bmi"]))
        if fill
        else records_df
    )


def build_unscaled_features(records_df: DataFrame, key: str = "id") -> DataFrame:
    """Return the key, 14 features and target for decoded records. Scores are unscaled, and null if inputs are missing."""
    # Spark does not eliminate common subexpressions across conditional branches, so compute shared terms as columns.
    excess_exprs = risk_scores.metabolic_excesses()
    terms_df = with_bmi(records_df).withColumns(
        excess_exprs | {"age_risk": risk_scores.age_risk()}
    )
    has_pressures = all_of(map(is_finite, ("age_years", *PRESSURES)))
    has_measurements = has_pressures & F.isnotnull("bmi")
    has_lab_values = all_of(
        value.isNotNull() for value in risk_scores.laboratory_values().values()
    )
    pressure_risks = risk_scores.pressure_age_risks(F.col("age_risk"))
    score_exprs = {
        name: F.when(has_pressures, risk) for name, risk in pressure_risks.items()
    } | {
        "metabolic_syndrome_score": F.when(
            has_measurements & has_lab_values,
            risk_scores.metabolic_burden(columns_by_name(excess_exprs)),
        ),
        "low_risk_paradox_score": F.when(
            has_measurements, F.log1p(risk_scores.additive_risk())
        ),
    }
    return with_model_codes(terms_df.withColumns(score_exprs)).select(
        key, *FEATURES, "target"
    )


def fit_score_scaler(unscaled_df: DataFrame) -> Scaler:
    """Fit a scaler for the four scores: skewness-based for the metabolic score and robust for the others."""
    strategies = dict.fromkeys(SCORES, "robust") | {
        "metabolic_syndrome_score": "by_skew"
    }
    return fit_scaler(unscaled_df, strategies, pin_ends=False)
