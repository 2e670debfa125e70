"""Training data preparation: scaling, labelling and train/test splitting of processed matches."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from matchsieve.config import (
    DEFAULT_LABEL_RULES,
    DEFAULT_MODEL_SETTINGS,
    LabelRules,
    ModelSettings,
)
from matchsieve.models.labels import add_labels
from matchsieve.models.scaling import FEATURE_ARRAY, Scaling
from matchsieve.models.split import Split
from matchsieve.operators.frames import with_exprs, materialize
from matchsieve.schemas import MatchKeys
from matchsieve.session import run_concurrently


@dataclass(frozen=True)
class TrainingExamples:
    """Matches with their feature array, label, train/test `side` and class weight.

    `alike` is a checkpointed aggregate with a `count` for each distinct combination of those four
    columns. Most features have low cardinality, so it grows more slowly than the number of matches.
    """

    rows: DataFrame
    alike: DataFrame
    identity: tuple[str, ...]
    scaling: Scaling
    split: Split
    settings: ModelSettings

    @staticmethod
    def prepare(
        matches: DataFrame,
        features: Sequence[str],
        settings: ModelSettings = DEFAULT_MODEL_SETTINGS,
        rules: LabelRules = DEFAULT_LABEL_RULES,
    ) -> TrainingExamples:
        """Prepare stored or checkpointed `matches`. Raises if either label lacks training data."""
        key_cols = MatchKeys.of(matches).ordinal
        scaling, labelled_df = run_concurrently(
            matches.sparkSession,
            lambda: Scaling.fit(matches, features),
            lambda: add_labels(matches, rules),
        )
        split = Split.draw(labelled_df, key_cols, settings)
        split.require_both_labels()
        examples_df = scaling.add_feature_array(split.add_sides(labelled_df))
        counts_df = materialize(
            _count_identical_rows(examples_df, len(scaling.features))
        )
        return TrainingExamples(
            examples_df, counts_df, key_cols, scaling, split, settings
        )

    @property
    def train_rows(self) -> int:
        """The number of rows in the training set."""
        return sum(self.split.train_rows.values())

    @property
    def test_rows(self) -> int:
        """The number of rows in the test set."""
        return sum(self.split.test_rows.values())

    @property
    def match_count(self) -> int:
        """The total number of rows in the training and test sets."""
        return self.train_rows + self.test_rows

    def train_side(self) -> DataFrame:
        """Return the training set for the classifiers."""
        return self.rows.filter("side = 'train'")

    def counted_train_side(self) -> DataFrame:
        """Return the training set as deduplicated rows with counts, from `alike`."""
        return self.alike.filter("side = 'train'")

    def test_side(self) -> DataFrame:
        """Return the test set, held out to evaluate the classifiers."""
        return self.rows.filter("side = 'test'")


def _count_identical_rows(df: DataFrame, num_features: int) -> DataFrame:
    """Count duplicates using one column per feature, as grouping by array<double> bypasses codegen."""
    feature_exprs = {
        f"_feature{index}": f"{FEATURE_ARRAY}[{index}]" for index in range(num_features)
    }
    group_cols = ("label", "side", "class_weight")
    counts_df = (
        with_exprs(df, feature_exprs).groupBy(*feature_exprs, *group_cols).count()
    )
    return counts_df.selectExpr(
        f"array({', '.join(feature_exprs)}) AS {FEATURE_ARRAY}", *group_cols, "count"
    )
