"""Patient group definitions. Exploration, fairness and calibration reports each use different age bins."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from auscult.clinical import STANDARD_LABELS
from auscult.functions.bins import Bins
from auscult.functions.columns import decode, finite_or_null, is_finite

OVERALL = "All"

AGE_BANDS = Bins(
    (0, 40, 45, 50, 55, 60, 65, 70, 120),
    ("<40", "40-44", "45-49", "50-54", "55-59", "60-64", "65-69", "70+"),
)
AGE_GROUPS = Bins((0, 45, 60, 120), ("<45", "45-60", ">60"))
LIFE_STAGES = Bins((0, 45, 60, 100), ("Young", "Middle", "Elderly"), right_closed=True)
SUBGROUP_AGES = Bins((0, 45, 60, 100), ("<45", "45-60", ">60"), right_closed=True)

OBESITY_CLASSES = Bins(
    (0, 25, 30, 35, 100),
    ("Normal/Underweight", "Overweight", "Obese I", "Obese II/III"),
)
BMI_GROUPS = Bins(
    (0, 18.5, 24.9, 29.9, 100), ("Underweight", "Normal", "Overweight", "Obese")
)

PRESSURE_CATEGORIES = ("Normal", "Elevated", "Stage 1", "Stage 2")
HYPERTENSION_STAGES = (
    "Normal",
    "Elevated",
    "Stage 1 Hypertension",
    "Stage 2+ Hypertension",
)
SYSTOLIC_CLASSES = Bins.cut_at((120, 140, 160), PRESSURE_CATEGORIES)

RISK_LEVELS = Bins.cut_at((0.35, 0.65), ("Low", "Moderate", "High"), right_closed=True)

# Laboratory levels with their ranges in mg/dL, ordered by encoded value.
CHOLESTEROL_CATEGORIES = ("Normal (<200)", "Borderline (200-239)", "High (≥240)")
GLUCOSE_CATEGORIES = ("Normal (<100)", "Prediabetes (100-125)", "Diabetes (≥126)")


def standard_label(col_name: str) -> Column:
    """Decode an encoded categorical column to its standard labels."""
    return decode(col_name, STANDARD_LABELS[col_name])


def label_conditions(col_name: str) -> dict[str, Column]:
    """Return a predicate for each standard label of an encoded categorical column."""
    return {
        label: F.col(col_name) == code
        for code, label in enumerate(STANDARD_LABELS[col_name])
    }


def standard_label_or_null(col_name: str) -> Column:
    """Replace values that are not among the column's standard labels with null."""
    label = F.col(col_name)
    return F.when(label.isin(*STANDARD_LABELS[col_name]), label)


def pressure_category(
    systolic: str, diastolic: str, labels: tuple[str, ...] = PRESSURE_CATEGORIES
) -> Column:
    """Return the first matching blood pressure category, or the last by default. Missing values match no condition."""
    sbp = finite_or_null(systolic)
    dbp = finite_or_null(diastolic)
    normal, elevated, stage_1, stage_2 = labels
    return (
        F.when((sbp < 120) & (dbp < 80), normal)
        .when((sbp < 130) & (dbp < 80), elevated)
        .when(((sbp >= 130) & (sbp < 140)) | ((dbp >= 80) & (dbp < 90)), stage_1)
        .otherwise(stage_2)
    )


def measured_pressure_category(
    systolic: str, diastolic: str, labels: tuple[str, ...] = PRESSURE_CATEGORIES
) -> Column:
    """Return the :func:`pressure_category`, or null if either pressure is missing."""
    return F.when(
        is_finite(systolic) & is_finite(diastolic),
        pressure_category(systolic, diastolic, labels),
    )


def explode_with_overall(group: Column) -> Column:
    """Explode each row into one row for ``OVERALL`` and, if ``group`` is not null, one for its own group."""
    overall = F.lit(OVERALL)
    return F.explode(
        F.when(group.isNull(), F.array(overall)).otherwise(F.array(overall, group))
    )
