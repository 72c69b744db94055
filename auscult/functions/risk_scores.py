"""Unscaled engineered risk scores, computed from the columns of a decoded patient record."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from auscult.clinical import CHOLESTEROL_MG_DL, GLUCOSE_MG_DL
from auscult.functions.columns import (
    finite_or_null,
    case_when,
    positive_part,
    safe_divide,
    recode,
    sum_of,
)

Steps = tuple[tuple[float, ...], tuple[float, ...]]

# Relative risk step functions, as (upper bounds, factors). The last factor applies at or above the last bound.
AGE_STEPS = ((30, 40, 50, 60, 70), (0.25, 0.5, 1.0, 1.8, 3.2, 5.5))
SYSTOLIC_STEPS = ((120, 130, 140), (1.0, 1.8, 2.8, 5.0))
DIASTOLIC_STEPS = ((80, 90, 100), (1.0, 1.6, 2.5, 4.0))

# Additive score: (healthy limit, size of one unit of excess, points per unit) for each measure.
EXCESS_POINTS = {
    "age_years": (45, 10, 1.8),
    "systolic_bp": (120, 20, 2.5),
    "diastolic_bp": (80, 10, 1.2),
    "bmi": (23, 5, 0.8),
}

# Additive score: (points by label, default points for other or null labels) for each label column.
LABEL_POINTS = {
    "cholesterol_level": ({"Normal": 0.0, "High": 2.5}, 1.0),
    "glucose_level": ({"Normal": 0.0, "Diabetes": 2.2}, 0.8),
}
HABIT_POINTS = {
    "physical_activity": ({"Inactive/Low": 0.6}, 0.0),
    "smoking_status": ({"Smoker": 1.2}, 0.0),
    "alcohol_intake": ({"Yes/Regularly": 0.4}, 0.0),
}


def body_mass_index() -> Column:
    """Compute BMI from weight (kg) and height (cm); null unless both are finite and height is positive."""
    height_m = finite_or_null("height") / 100
    return F.when(
        F.col("height") > 0, safe_divide(finite_or_null("weight"), height_m * height_m)
    )


def laboratory_values() -> dict[str, Column]:
    """Map cholesterol and glucose levels to typical concentrations in mg/dL."""
    return {
        "cholesterol_mg_dl": recode("cholesterol_level", CHOLESTEROL_MG_DL),
        "glucose_mg_dl": recode("glucose_level", GLUCOSE_MG_DL),
    }


def step_risk(value: Column, steps: Steps) -> Column:
    """Return the factor of the first step whose upper bound exceeds the value."""
    bounds, factors = steps
    return case_when(
        ((value < bound, factor) for bound, factor in zip(bounds, factors)), factors[-1]
    )


def age_risk() -> Column:
    """Compute risk by decade of age, adding an exponential term from age 50 and a quadratic term from age 60."""
    age = F.col("age_years")
    exponential = F.when(age >= 50, F.exp(0.035 * (age - 50)) - 1).otherwise(0)
    quadratic = F.when(age >= 60, (age - 60) ** 2 / 100).otherwise(0)
    return step_risk(age, AGE_STEPS) + exponential + quadratic


def pressure_age_risks(age_factor: Column | None = None) -> dict[str, Column]:
    """Multiply systolic and diastolic risk by :func:`age_risk`, or by a precomputed ``age_factor``."""
    age_factor = age_risk() if age_factor is None else age_factor
    return {
        "systolic_age_risk": step_risk(F.col("systolic_bp"), SYSTOLIC_STEPS)
        * age_factor,
        "diastolic_age_risk": step_risk(F.col("diastolic_bp"), DIASTOLIC_STEPS)
        * age_factor,
    }


def metabolic_excesses() -> dict[str, Column]:
    """Return the weighted excess over healthy levels for BMI, blood pressure, lab values and age."""
    lab_values = laboratory_values()
    excesses = {
        "bmi_excess": 0.04 * (F.col("bmi") - 25),
        "systolic_excess": 0.019 * (F.col("systolic_bp") - 120),
        "diastolic_excess": 0.038 * F.abs(F.col("diastolic_bp") - 75),
        "cholesterol_excess": 0.005 * (lab_values["cholesterol_mg_dl"] - 180),
        "glucose_excess": 0.007 * (lab_values["glucose_mg_dl"] - 100),
        "age_excess": 0.02 * (F.col("age_years") - 50),
    }
    return {name: positive_part(excess) for name, excess in excesses.items()}


def metabolic_burden(excesses: Mapping[str, Column] | None = None) -> Column:
    """Sum the softplus of each term in :func:`metabolic_excesses`, or in precomputed ``excesses``."""
    return sum_of(map(_softplus, (excesses or metabolic_excesses()).values()))


def additive_risk(include_habits: bool = True) -> Column:
    """Sum the risk points for measures above their healthy limits, lab levels and, optionally, lifestyle habits."""
    measure_terms = [
        points * positive_part(F.col(name) - limit) / unit
        for name, (limit, unit, points) in EXCESS_POINTS.items()
    ]
    label_points = LABEL_POINTS | HABIT_POINTS if include_habits else LABEL_POINTS
    label_terms = [
        recode(name, points, default)
        for name, (points, default) in label_points.items()
    ]
    return sum_of(measure_terms + label_terms)


def _softplus(value: Column) -> Column:
    """Compute ln(1 + e^x). Large inputs return x, which is equal in double precision and avoids overflow."""
    return F.when(value > 700, value).otherwise(F.ln(1 + F.exp(value)))
