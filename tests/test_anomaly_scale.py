"""Tests for computing anomaly metrics at scale without traversing every tree for every match."""

from dataclasses import replace

import numpy as np

from matchsieve.config import DEFAULT_MODEL_SETTINGS
from matchsieve.models.integrity import train
from matchsieve.models.isolation_forest import mark_anomalies
from matchsieve.models.isolation_trees import mean_path_lengths
from matchsieve.operators.ensemble import AnomalyRange
from matchsieve.operators.frames import materialize


def test_duplicate_feature_vectors_are_scored_once_but_all_counted(spark):
    matches_df = spark.range(130_000).selectExpr(
        "id AS row_id", "id % 4 AS total_flags", "int(log2(id + 1)) AS total_cards"
    )
    settings = replace(DEFAULT_MODEL_SETTINGS, forest_trees=8, isolation_trees=8)
    training = train(matches_df, ["total_flags", "total_cards"], settings)
    assert training.anomalies.count() <= 2 * 4 * 17

    row_scores_df = materialize(training.isolated.select("iso_raw"))
    anomalies_df = mark_anomalies(
        row_scores_df, "-iso_raw", settings.contamination
    ).filter("is_anomaly")
    assert training.model.anomaly_range == AnomalyRange.of(row_scores_df)
    assert (
        training.metrics()["iso_anomalies_pct"]
        == 100 * anomalies_df.count() / 130_000
        > 0
    )


def test_points_are_split_only_at_nodes_they_reach():
    runs_per_level = []

    class LookupCountingArray(np.ndarray):
        def take(self, nodes):
            runs_per_level.append(len(nodes))
            return np.asarray(self).take(nodes)

    # The root splits on the flag; only flagged points are then split on price.
    points = np.array([[flag, price] for flag in (0, 1) for price in (1.0, 2.0, 3.0)])
    features = np.array([[0, 0, 0, 1]])
    thresholds = np.array([[np.inf, 0.5, np.inf, 2.0]])
    leaf_indices = mean_path_lengths(
        points, features, thresholds.view(LookupCountingArray), np.arange(4.0)[None]
    )
    assert leaf_indices.tolist() == [0, 0, 0, 2, 2, 3]
    assert runs_per_level == [2, 3]
