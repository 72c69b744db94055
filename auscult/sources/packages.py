"""Model registry backed by a folder containing the ``model_packages`` and ``model_trees`` tables."""

import logging
from datetime import UTC, datetime

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from auscult.errors import MissingInputError
from auscult.models.package import (
    DEFAULT_BANDS,
    DEFAULT_THRESHOLD,
    Calibrator,
    ModelPackage,
    RiskBand,
)
from auscult.models.trees import SymmetricTree, TreeEnsemble
from auscult.operators.summaries import collect_summary, create_local_dataframe
from auscult.sources.storage import exists
from auscult.sources.tables import read_table

logger = logging.getLogger(__name__)

# Limit how much is loaded at once, because loaded models are sent to every executor.
MAX_PACKAGES = 1000
MAX_TREES = 50_000

PACKAGE_SCHEMA = """
    model_id bigint, created_at timestamp, feature_names array<string>, feature_defaults array<double>,
    bias double, calibration_method string, beta_params array<double>,
    iso_points array<struct<x: double, y: double>>, threshold double,
    risk_bands array<struct<
        max_score: double, risk_group: string, disease_prevalence: double, mean_risk_score: double>>
"""
TREE_SCHEMA = """
    tree_id bigint, model_id bigint, tree_no int, split_features array<string>, split_borders array<double>,
    leaf_values array<double>, leaf_weights array<double>
"""


class ModelRegistry:
    """Registry reader that loads the latest package eagerly and all other packages on demand."""

    def __init__(self, spark: SparkSession, model_dir: str):
        self._model_dir = model_dir
        self._table = _read_package_table(spark, model_dir)
        self._newest = load_latest_package(spark, model_dir)
        self._loaded = []

    def packages_for(self, requests_df: DataFrame) -> list[ModelPackage]:
        """Return the packages requested by ``model_id``, followed by the latest. They are cached for the next call."""
        other_packages_df = self._table.where(
            F.col("model_id") != self._newest.model_id
        )
        referenced_df = other_packages_df.join(
            requests_df.select("model_id").distinct(), "model_id", "semi"
        )
        rows_by_id = {
            row.model_id: row for row in collect_summary(referenced_df, MAX_PACKAGES)
        }
        cached = {
            package.model_id: package
            for package in self._loaded
            if package.model_id in rows_by_id
        }
        uncached_rows = [
            row for model_id, row in rows_by_id.items() if model_id not in cached
        ]
        self._loaded = [
            *cached.values(),
            *(
                _load_packages_with_trees(
                    requests_df.sparkSession, self._model_dir, uncached_rows
                )
                if uncached_rows
                else []
            ),
        ]
        return [*self._loaded, self._newest]


def load_packages(spark: SparkSession, model_dir: str) -> list[ModelPackage]:
    """Load all saved packages, ordered from oldest to newest."""
    rows = collect_summary(
        _read_package_table(spark, model_dir).orderBy("created_at", "model_id"),
        MAX_PACKAGES,
    )
    return _load_packages_with_trees(spark, model_dir, rows)


def load_latest_package(spark: SparkSession, model_dir: str) -> ModelPackage:
    """Load the most recently created package, breaking ties by highest ``model_id``."""
    sorted_df = _read_package_table(spark, model_dir).orderBy(
        F.desc("created_at"), F.desc("model_id")
    )
    return _load_packages_with_trees(spark, model_dir, sorted_df.take(1))[0]


def save_package(
    spark: SparkSession, package: ModelPackage, model_dir: str
) -> ModelPackage:
    """Append a package to a registry, creating the registry if needed, and return the package with its assigned id.

    The trees are written first, so an interrupted save never leaves a package without its trees.
    """
    tree_path = f"{model_dir}/model_trees.parquet"
    package_path = f"{model_dir}/model_packages.parquet"
    max_model_id = max(
        _read_max_id(spark, path, "model_id") for path in (tree_path, package_path)
    )
    max_tree_id = _read_max_id(spark, tree_path, "tree_id")
    package, names = package._replace(model_id=max_model_id + 1), package.feature_names
    tree_rows = [
        (
            max_tree_id + tree_no,
            package.model_id,
            tree_no,
            [names[f] for f in features],
            borders,
            values,
            weights,
        )
        for tree_no, (features, borders, values, weights) in enumerate(
            package.ensemble.trees, 1
        )
    ]
    base_fields = (
        package.model_id,
        datetime.now(UTC),
        names,
        package.defaults,
        package.ensemble.bias,
    )
    package_row = (*base_fields, *package.calibrator, package.threshold, package.bands)
    create_local_dataframe(spark, tree_rows, TREE_SCHEMA).coalesce(1).write.parquet(
        tree_path, mode="append"
    )
    create_local_dataframe(spark, [package_row], PACKAGE_SCHEMA).write.parquet(
        package_path, mode="append"
    )
    logger.info(
        "Saved model %d with %d trees in %s",
        package.model_id,
        len(tree_rows),
        model_dir,
    )
    return package


def _read_max_id(spark: SparkSession, path: str, id_column: str) -> int:
    if not exists(spark, path):
        return 0
    return (
        spark.read.schema(f"{id_column} bigint")
        .parquet(path)
        .agg(F.max(id_column))
        .first()[0]
        or 0
    )


def _read_package_table(spark: SparkSession, model_dir: str) -> DataFrame:
    return read_table(spark, model_dir, "model_packages")


def _load_packages_with_trees(
    spark: SparkSession, model_dir: str, package_rows: list[Row]
) -> list[ModelPackage]:
    if not package_rows:
        raise MissingInputError(f"There is no saved model package in {model_dir}")
    model_filter = F.col("model_id").isin([row.model_id for row in package_rows])
    tree_rows = collect_summary(
        read_table(spark, model_dir, "model_trees").where(model_filter), MAX_TREES
    )
    tree_rows.sort(key=lambda tree: (tree.tree_no, tree.tree_id))
    return [
        _build_package(
            row, [tree for tree in tree_rows if tree.model_id == row.model_id]
        )
        for row in package_rows
    ]


def _build_package(row: Row, tree_rows: list[Row]) -> ModelPackage:
    """Build a package from registry rows, using defaults where older packages lack a calibrator, threshold or bands."""
    trees = tuple(
        SymmetricTree(
            tuple(map(row.feature_names.index, tree.split_features)),
            tuple(tree.split_borders),
            np.array(tree.leaf_values),
            np.array(tree.leaf_weights),
        )
        for tree in tree_rows
    )
    return ModelPackage(
        model_id=row.model_id,
        ensemble=TreeEnsemble(tuple(row.feature_names), row.bias, trees),
        defaults=tuple(row.feature_defaults),
        calibrator=Calibrator(
            row.calibration_method,
            tuple(row.beta_params or ()) or None,
            tuple(map(tuple, row.iso_points or ())) or None,
        ),
        threshold=DEFAULT_THRESHOLD if row.threshold is None else row.threshold,
        bands=tuple(RiskBand(**band.asDict()) for band in row.risk_bands or ())
        or DEFAULT_BANDS,
    )
