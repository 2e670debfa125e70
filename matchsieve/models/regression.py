"""MLlib logistic regression fitted on the full training set with balanced class weights."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame

from matchsieve.functions.numbers import double_literal
from matchsieve.models.examples import TrainingExamples
from matchsieve.models.scaling import FEATURE_ARRAY
from matchsieve.models.training_set import MLLIB_COLUMNS, repartition_deterministically
from matchsieve.operators.frames import with_exprs

_TOLERANCE = 1e-10
_DEFAULT_NUM_PARTITIONS = 2


@dataclass(frozen=True)
class Regression:
    """A fitted logistic regression, small enough to be inlined as a SQL expression for scoring."""

    intercept: float
    coefficients: list[float]

    @staticmethod
    def fit(examples: TrainingExamples) -> Regression:
        """Minimize the weighted log loss plus an L2 penalty of half the squared coefficient norm.

        MLlib divides the loss by the total weight, and balanced weights sum to the row count.
        """
        classifier = LogisticRegression(
            maxIter=examples.settings.regression_iterations,
            regParam=1 / examples.train_rows,
            standardization=False,
            tol=_TOLERANCE,
            **MLLIB_COLUMNS,
        )
        weighted_df = with_exprs(
            examples.counted_train_side(), weight="count * class_weight"
        )
        model = classifier.fit(
            repartition_deterministically(
                weighted_df, [FEATURE_ARRAY, "label"], _DEFAULT_NUM_PARTITIONS
            )
        )
        return Regression(model.intercept, model.coefficients.toArray().tolist())

    def add_probability(self, df: DataFrame, name: str) -> DataFrame:
        """Add column `name` with the probability of label 1, predicted from `FEATURE_ARRAY`."""
        terms = (
            f"{double_literal(c)} * {FEATURE_ARRAY}[{i}]"
            for i, c in enumerate(self.coefficients)
        )
        margin = " + ".join([double_literal(self.intercept), *terms])
        return with_exprs(df, {name: f"1 / (1 + exp(-({margin})))"})
