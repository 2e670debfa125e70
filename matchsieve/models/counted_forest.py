"""A histogram-based random forest for large match histories, trained on per-cell match counts.

A cell is one combination of feature bins. Matches in the same cell are indistinguishable to a tree,
so training on the counts gives the same tree as training on the individual matches. Spark
aggregates the matches once, and the cost per tree then depends on the number of cells, which
plateaus as the history grows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from matchsieve.config import ModelSettings
from matchsieve.models import counted_trees, isolation_trees
from matchsieve.models.counted_trees import grow_tree, to_cells
from matchsieve.models.isolation_trees import mean_path_lengths, iter_feature_blocks
from matchsieve.models.scaling import FEATURE_ARRAY
from matchsieve.operators.distribution import frequency_table
from matchsieve.operators.frames import with_exprs, materialize, aggregate_exprs

# Pickle the tree modules by value so that executors need numpy but not this package.
cloudpickle.register_pickle_by_value(counted_trees)
cloudpickle.register_pickle_by_value(isolation_trees)

_TREE_ARRAY_COLUMNS = ("features", "last_bins", "probabilities", "decreases")
_TREE_SCHEMA = (
    "tree bigint, features array<int>, last_bins array<double>, probabilities array<double>, "
    "decreases array<double>"
)


def compute_bin_edges(
    df: DataFrame, max_bins: int, matches: str = "1"
) -> list[np.ndarray]:
    """Compute edges for up to `max_bins` bins of about equal `weight` per `FEATURE_ARRAY` feature.

    A feature with at most `max_bins` distinct values gets one bin per value. Edges are midpoints
    between adjacent values. `matches` is a SQL expression for the number of matches in each row.
    """
    weighted_df = with_exprs(df, weight=f"weight * {matches}")
    values_df = weighted_df.selectExpr(
        "weight", f"posexplode({FEATURE_ARRAY}) AS (series, value)"
    )
    frequencies_df = frequency_table(values_df, "weight")
    cardinalities = [
        count for _, count in sorted(frequencies_df.groupBy("series").count().collect())
    ]
    is_low_cardinality = (
        f"array({', '.join(str(count <= max_bins) for count in cardinalities)})[series]"
    )
    quantile_bin = f"floor({max_bins} * (before + frequency / 2) / total)"
    by_bin = with_exprs(
        frequencies_df, bin=f"if({is_low_cardinality}, value, {quantile_bin})"
    ).groupBy("series", "bin")
    bounds = np.array(
        sorted(aggregate_exprs(by_bin, low="min(value)", high="max(value)").collect())
    )
    feature_bounds = (
        bounds[bounds[:, 0] == feature, 2:].T for feature in range(len(cardinalities))
    )
    return [highs[:-1] / 2 + lows[1:] / 2 for lows, highs in feature_bounds]


def count_cells(
    df: DataFrame, bin_edges: list[np.ndarray], matches: str = "1"
) -> DataFrame:
    """Count matches by `cell` and `label`, keeping the per-match `weight`, and checkpoint."""

    @arrow_udf("binary")
    def assign_cells(batch: pa.Array) -> pa.Array:
        cells = to_cells(
            batch.flatten().to_numpy().reshape(-1, len(bin_edges)), bin_edges
        )
        return pa.array(cells.tolist(), pa.binary())

    by_cell = df.groupBy(assign_cells(FEATURE_ARRAY).alias("cell"), "label", "weight")
    return materialize(aggregate_exprs(by_cell, count=f"sum({matches})"))


@dataclass(frozen=True)
class HistogramRandomForest:
    """A forest with one row per tree and bin edges in `cuts`. Its size depends only on settings."""

    trees: pa.Table

    @staticmethod
    def fit(
        cells: DataFrame,
        bin_edges: list[np.ndarray],
        sample_fraction: float,
        settings: ModelSettings,
    ) -> HistogramRandomForest:
        """Train the trees in parallel, each on its own sample of the matches counted in `cells`.

        Sampling each match with probability `sample_fraction` is a binomial draw per cell.
        Every task loads all cells into memory, so their number must be bounded.
        """
        num_tasks = min(
            settings.forest_trees, cells.sparkSession.sparkContext.defaultParallelism
        )
        seed = settings.seed
        num_trees = settings.forest_trees
        array_columns = _TREE_ARRAY_COLUMNS
        tree_limits = settings.forest_depth, settings.forest_min_leaf

        def fit_trees(table: pa.Table) -> pa.Table:
            table = table.sort_by([("cell", "ascending"), ("label", "ascending")])
            cell_bytes = b"".join(table["cell"].to_pylist())
            bins = np.frombuffer(cell_bytes, np.uint8).reshape(len(table), -1)
            labels = table["label"].to_numpy()
            counts = table["count"].to_numpy()
            class_weights = np.zeros(2)
            class_weights[labels] = table["weight"].to_numpy()
            tree_rows = []
            for tree_id in range(table["task"][0].as_py(), num_trees, num_tasks):
                rng = np.random.default_rng([seed, tree_id])
                sampled_counts = rng.binomial(counts, sample_fraction)
                arrays = grow_tree(
                    bins, labels, sampled_counts, class_weights, *tree_limits, rng
                )
                tree_rows.append(
                    {"tree": tree_id, **dict(zip(array_columns, arrays, strict=True))}
                )
            return pa.Table.from_pylist(tree_rows)

        replicated_df = cells.selectExpr(
            "*", f"explode(sequence(0, {num_tasks - 1})) AS task"
        )
        by_task = replicated_df.repartitionById(num_tasks, "task").groupBy("task")
        trees = by_task.applyInArrow(fit_trees, _TREE_SCHEMA).toArrow().sort_by("tree")
        edges_column = pa.array(
            [bin_edges] * len(trees), pa.list_(pa.list_(pa.float64()))
        )
        return HistogramRandomForest(trees.append_column("cuts", edges_column))

    @staticmethod
    def from_frame(trees: DataFrame) -> HistogramRandomForest:
        """Load a forest from a DataFrame with one row per tree."""
        return HistogramRandomForest(trees.toArrow().sort_by("tree"))

    def probability(self) -> Column:
        """Return a column with the probability of label 1, predicted from `FEATURE_ARRAY`."""
        arrays = [
            np.stack(self.trees[name].to_numpy()) for name in _TREE_ARRAY_COLUMNS[:3]
        ]
        bin_edges = [np.array(edges) for edges in self.trees["cuts"][0].as_py()]

        @arrow_udf("double")
        def probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for points in iter_feature_blocks(batches):
                unique_cells, inverse = np.unique(
                    to_cells(points, bin_edges), return_inverse=True
                )
                bins = unique_cells.view(np.uint8).reshape(-1, len(bin_edges))
                # Reuse the isolation tree traversal; these leaves store probabilities, not path lengths.
                yield pa.array(mean_path_lengths(bins, *arrays)[inverse])

        return probability(FEATURE_ARRAY)

    def importances(self) -> np.ndarray:
        """Return each feature's normalized impurity decrease, averaged over trees with a split."""
        decreases = np.stack(self.trees["decreases"].to_numpy())
        totals = decreases.sum(axis=1, keepdims=True)
        importances = (decreases / np.where(totals > 0, totals, 1)).sum(axis=0)
        return importances / (importances.sum() or 1)
