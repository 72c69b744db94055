"""Exploratory data analysis report."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from auscult.catalog import job
from auscult.plans.exploration import associations, distributions
from auscult.plans.reporting import section_of, write_sections
from auscult.sources.storage import resolve_output_folder


@job
def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise patient data before modelling: distributions, outcome crosstabs, effect sizes and correlations.

    Writes one folder per section and returns the table of contents.
    """
    build_section = partial(section_of, spark, data_dir)
    sections = {
        "distributions": build_section(
            distributions.box_stats_by_outcome,
            distributions.density_curves,
            distributions.histograms_by_outcome,
            distributions.population_histograms,
            distributions.category_counts,
        ),
        "effects": build_section(
            associations.rank_sum_effects,
            associations.score_separation,
            associations.chi_square_associations,
        ),
        "outcomes": build_section(
            distributions.score_quintile_rates,
            distributions.outcome_crosstabs,
            distributions.clinical_group_outcomes,
            distributions.score_means_by_level,
        ),
        "correlations": build_section(
            associations.correlation_matrix,
            associations.pair_regressions,
            associations.variance_inflation,
        ),
    }
    return write_sections(
        spark, sections, resolve_output_folder(spark, output_dir, "exploration")
    )
