"""Isolation forest, which MLlib does not provide, with parallel training and Arrow UDF scoring."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from matchsieve.config import DEFAULT_MODEL_SETTINGS, ModelSettings
from matchsieve.functions.numbers import double_literal
from matchsieve.models import isolation_trees
from matchsieve.models.isolation_trees import (
    expected_path_length,
    grow_tree,
    mean_path_lengths,
    iter_feature_blocks,
)
from matchsieve.models.scaling import FEATURE_ARRAY
from matchsieve.operators.distribution import exact_quantile
from matchsieve.operators.frames import with_exprs
from matchsieve.operators.sampling import draw_sample

# Pickle the tree routines by value so executors need NumPy but not this package.
cloudpickle.register_pickle_by_value(isolation_trees)

_TREE_ARRAY_COLUMNS = ("features", "thresholds", "path_lengths")
TREE_SCHEMA = (
    "tree bigint, sample_size bigint, "
    "features array<int>, thresholds array<double>, path_lengths array<double>"
)


@dataclass(frozen=True)
class IsolationForest:
    """A fitted isolation forest, stored as one `TREE_SCHEMA` row per tree.

    Model size depends on the settings, not on the data volume.
    """

    trees: pa.Table

    @staticmethod
    def fit(
        df: DataFrame,
        id_columns: tuple[str, ...],
        settings: ModelSettings = DEFAULT_MODEL_SETTINGS,
    ) -> IsolationForest:
        """Fit each tree on its own random sample of the `FEATURE_ARRAY` column."""
        seed = settings.seed
        array_columns = _TREE_ARRAY_COLUMNS

        def fit_tree(sample: pa.Table) -> pa.Table:
            tree_id = sample["tree"][0].as_py()
            points = np.stack(sample["point"].to_numpy())
            arrays = grow_tree(points, np.random.default_rng([seed, tree_id]))
            tree_data = {
                name: [array] for name, array in zip(array_columns, arrays, strict=True)
            }
            return pa.table(
                {"tree": [tree_id], "sample_size": [len(points)], **tree_data}
            )

        samples_df = _sample_points_per_tree(df, id_columns, settings)
        num_partitions = min(
            settings.isolation_trees, df.sparkSession.sparkContext.defaultParallelism
        )
        trees_df = (
            samples_df.repartition(num_partitions, "tree")
            .groupBy("tree")
            .applyInArrow(fit_tree, TREE_SCHEMA)
        )
        return IsolationForest.from_frame(trees_df)

    @staticmethod
    def from_frame(trees_df: DataFrame) -> IsolationForest:
        """Build a forest by collecting a DataFrame with one row per tree."""
        return IsolationForest(trees_df.toArrow().sort_by("tree"))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the forest as a DataFrame with one row per tree."""
        return spark.createDataFrame(self.trees)

    def anomaly_score(self) -> Column:
        """Return the anomaly score of `FEATURE_ARRAY`, from 0 to 1; higher is more anomalous."""
        if self.trees.num_rows == 0:
            return expr(double_literal(None))
        arrays = [np.stack(self.trees[name].to_numpy()) for name in _TREE_ARRAY_COLUMNS]
        expected_length = (
            expected_path_length(self.trees["sample_size"][0].as_py()) or 1.0
        )

        @arrow_udf("double")
        def anomaly_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for points in iter_feature_blocks(batches):
                yield pa.array(
                    np.exp2(-mean_path_lengths(points, *arrays) / expected_length)
                )

        return anomaly_score(FEATURE_ARRAY)


def mark_anomalies(
    scored_df: DataFrame, score_column: str, contamination: float, weight: str = "1"
) -> DataFrame:
    """Add `is_anomaly`, true for the top `contamination` fraction of matches by score.

    `weight` is a SQL expression for the number of matches each row represents.
    """
    threshold = exact_quantile(scored_df, score_column, 1 - contamination, weight)
    return with_exprs(
        scored_df, is_anomaly=f"{score_column} > {double_literal(threshold)}"
    )


def _sample_points_per_tree(
    df: DataFrame, id_columns: tuple[str, ...], settings: ModelSettings
) -> DataFrame:
    """Return each tree's training sample as (`tree`, `point`) rows.

    A single pass samples a pool large enough for all trees, and each tree then subsamples the pool.
    For any one tree, this is equivalent to sampling from the full dataset.
    """
    row_count = df.count()
    sample_size = min(settings.isolation_sample, row_count)
    pool_size = min(settings.isolation_trees * sample_size, row_count)
    points_df = df.selectExpr(*id_columns, f"{FEATURE_ARRAY} AS point")
    pool_df = draw_sample(points_df, id_columns, pool_size, row_count, settings.seed)

    rng = np.random.default_rng(settings.seed)
    tree_ids = np.arange(settings.isolation_trees)
    positions = [
        rng.choice(pool_size, sample_size, replace=False) + 1 for _ in tree_ids
    ]
    assignments = pa.table({"tree": tree_ids, "places": positions})
    assignments_df = df.sparkSession.createDataFrame(assignments).selectExpr(
        "tree", "explode(places) AS place"
    )
    return assignments_df.join(pool_df, "place").select("tree", "point")
