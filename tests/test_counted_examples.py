"""Tests for training both classifiers on a large history from pre-aggregated example counts."""

from dataclasses import replace

import numpy as np

from matchsieve.config import DEFAULT_MODEL_SETTINGS
from matchsieve.models import random_forest
from matchsieve.models.counted_forest import compute_bin_edges, count_cells
from matchsieve.models.examples import TrainingExamples
from matchsieve.models.random_forest import RandomForest
from matchsieve.models.regression import Regression

FEATURES = ["total_flags", "total_cards"]
SETTINGS = replace(DEFAULT_MODEL_SETTINGS, forest_trees=8)


def history(spark):
    return spark.range(2000).selectExpr(
        "id AS row_id", "id % 4 AS total_flags", "int(sqrt(id)) AS total_cards"
    )


def test_fitting_classifiers_does_not_rescan_matches(spark, monkeypatch):
    monkeypatch.setattr(random_forest, "SHORT_HISTORY_ROWS", 10)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    matches_df = history(spark)
    examples = TrainingExamples.prepare(
        matches_df.mapInArrow(count_rows, matches_df.schema), FEATURES, SETTINGS
    )
    rows_read_before_fit = rows_read.value
    assert (
        RandomForest.fit(examples).importances(spark, FEATURES).first().feature
        == "total_flags"
    )
    assert Regression.fit(examples).coefficients[0] > 0
    assert rows_read.value == rows_read_before_fit > 0


def test_aggregated_and_raw_examples_give_same_bin_edges_and_cells(spark):
    examples = TrainingExamples.prepare(history(spark), FEATURES, SETTINGS)
    raw_df, aggregated_df = (
        df.selectExpr("*", "0.5D + label AS weight")
        for df in (examples.train_side(), examples.counted_train_side())
    )
    bin_edges = compute_bin_edges(raw_df, 8)
    assert all(
        map(np.array_equal, bin_edges, compute_bin_edges(aggregated_df, 8, "count"))
    )
    expected_cells = sorted(count_cells(raw_df, bin_edges).collect())
    assert (
        sorted(count_cells(aggregated_df, bin_edges, "count").collect())
        == expected_cells
    )
