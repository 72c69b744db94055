"""Boundary-case tests for column expressions and distribution functions."""

import math
from statistics import NormalDist

import numpy as np
import pytest

from auscult.functions import distributions, groups
from auscult.functions.bins import Grid
from auscult.functions.columns import column, explode_records
from auscult.functions.parsing import parse_decimal_field, parse_decimal
from auscult.operators.summaries import create_local_dataframe


def evaluate(spark, expression, values, data_type="double"):
    return [
        row[0]
        for row in create_local_dataframe(spark, zip(values), f"x {data_type}")
        .select(expression)
        .collect()
    ]


def test_literals_round_trip(spark):
    values = [
        "it's \\ ${spark.app.name} ≥",
        "",
        0.1,
        -1e-300,
        math.inf,
        -math.inf,
        -7,
        2**62,
        True,
        None,
    ]
    assert (
        list(
            spark.range(1)
            .select(explode_records([{repr(value): value for value in values}]))
            .first()
        )
        == values
    )


def test_column_resolves_names_with_special_characters(spark):
    names = ["a.b", "with space", "back`tick"]
    assert spark.range(1).selectExpr("1", "2", "3").toDF(*names).select(
        *map(column, names)
    ).first() == (1, 2, 3)


def test_bins_are_closed_on_the_configured_side(spark):
    ages = [-1.0, 0.0, 45.0, 60.0, 100.0, 120.0, math.nan, math.inf, None]
    assert evaluate(spark, groups.AGE_GROUPS.label("x"), ages) == [
        None,
        "<45",
        "45-60",
        ">60",
        ">60",
        *[None] * 4,
    ]
    assert evaluate(spark, groups.SUBGROUP_AGES.label("x"), ages) == [
        None,
        None,
        "<45",
        "45-60",
        ">60",
        *[None] * 4,
    ]


def test_pressure_category_uses_first_matching_rule(spark):
    readings = {
        (119.0, 79.0): "Normal",
        (120.0, 79.0): "Elevated",
        (160.0, 85.0): "Stage 1",
        (135.0, math.nan): "Stage 1",
        (-math.inf, 70.0): "Stage 2",
        (140.0, 90.0): "Stage 2",
    }
    result_df = create_local_dataframe(spark, readings, "s double, d double").select(
        groups.pressure_category("s", "d")
    )
    assert [row[0] for row in result_df.collect()] == list(readings.values())


@pytest.mark.parametrize(
    "grid", [Grid(101, 100), Grid(49, 49), Grid(100, 220, start=11, step=2)]
)
def test_grid_lookup_matches_searchsorted_at_boundaries(spark, grid):
    points = (grid.start + grid.step * np.arange(grid.size)) / grid.divisor
    values = np.r_[points, np.nextafter(points, -1), np.nextafter(points, 2), 0, 1]
    assert evaluate(spark, grid.last_up_to("x"), values) == list(
        np.searchsorted(points, values, "right") - 1
    )
    assert evaluate(spark, grid.last_below("x"), values) == list(
        np.searchsorted(points, values, "left") - 1
    )


def test_nearest_grid_point_rounds_ties_down():
    assert [Grid(101, 100).nearest(value) for value in (0.375, 0.3751, -3, 7)] == [
        37,
        38,
        0,
        100,
    ]


def test_parse_decimal_accepts_only_decimal_strings(spark):
    valid = {" 12 ": 12.0, "-.5": -0.5, "+3.": 3.0, "1e2": 100.0, "007": 7.0}
    invalid = [
        "",
        " ",
        ".",
        "NaN",
        "inf",
        "0x1p3",
        "12f",
        "27,5",
        "1 2",
        "\t1",
        "1\n",
        "1e",
        None,
    ]
    actual = evaluate(spark, parse_decimal(column("x")), [*valid, *invalid], "string")
    assert actual == [*valid.values(), *[None] * len(invalid)]


def test_parse_decimal_field_allows_one_pair_of_quotes(spark):
    fields = ["12", '" 12"', '"12', '12"', '""12""', ' "12"', '""']
    assert evaluate(spark, parse_decimal_field(column("x")), fields, "string") == [
        12,
        12,
        *[None] * 5,
    ]


def test_normal_quantile_matches_the_standard_library():
    levels = np.r_[np.geomspace(1e-10, 0.5, 200), 1 - np.geomspace(1e-10, 0.5, 200)]
    expected = [NormalDist().inv_cdf(level) for level in levels]
    np.testing.assert_allclose(
        distributions.normal_quantile(levels), expected, atol=1e-13
    )


@pytest.mark.parametrize(
    "dof, critical",
    [(1, 3.841458820694124), (2, 5.991464547107979), (5, 11.070497693516351)],
)
def test_chi_square_tail_at_textbook_critical_values(dof, critical):
    assert distributions.chi_square_upper(critical, dof) == pytest.approx(
        0.05, rel=1e-10
    )


@pytest.mark.parametrize("dof", [1, 2, 7, 300, 120_000, 999_999, 5_000_000])
@pytest.mark.parametrize("t", [0.0, 0.3, 1.7, 1.8, 3.5])
def test_correlation_p_value_matches_integrated_t_density(t, dof):
    grid = np.linspace(0, t, 200_001)
    norm_constant = math.exp(
        math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)
    ) / math.sqrt(dof * math.pi)
    central_mass = 2 * np.trapezoid(
        norm_constant * np.exp(-(dof + 1) / 2 * np.log1p(grid**2 / dof)), grid
    )
    assert distributions.correlation_two_sided(
        t / math.sqrt(t * t + dof), dof
    ) == pytest.approx(1 - central_mass, abs=1e-8)
