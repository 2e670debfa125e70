"""Random forest fitted on the full training set with balanced class weights.

MLlib stores a sample count per row and tree, and passes every row through every tree once per
level. Large training sets are therefore aggregated into histogram cells first, and the same kind of
forest is fitted on the counts.

The trees regress on the 0/1 label. This selects the same splits as Gini impurity, and a leaf's mean
is its probability. MLlib's classification trees would merge sibling leaves that predict the same
label, coarsening the probabilities used in the integrity score.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession

from matchsieve.functions.numbers import double_literal
from matchsieve.models.counted_forest import (
    HistogramRandomForest,
    compute_bin_edges,
    count_cells,
)
from matchsieve.models.examples import TrainingExamples
from matchsieve.models.training_set import (
    MLLIB_COLUMNS,
    repartition_deterministically,
    add_feature_vector,
)
from matchsieve.operators.frames import with_exprs, create_local_df
from matchsieve.sources.files import FileSystemClient

_MAX_BINS = 64

# Sample as many distinct rows per tree as a bootstrap would, but without replacement.
# MLlib would count a row sampled twice as two rows towards the minimum leaf size.
_SUBSAMPLING_RATE = 0.632

# Round weights to multiples of this so sums are exact and summation order cannot affect a split.
_WEIGHT_STEP = 2**-12

_DEFAULT_NUM_PARTITIONS = 8

# Maximum row count for which MLlib's sample counts and node IDs per row and tree fit in memory.
SHORT_HISTORY_ROWS = 100_000

# Maximum number of histogram cells one task can hold. Above this, training falls back to MLlib.
MAX_CELLS = 1_000_000

_COUNTED_TREES = "counted_trees"


@dataclass(frozen=True)
class RandomForest:
    """A fitted random forest that classifies matches as suspicious or normal."""

    model: RandomForestRegressionModel | HistogramRandomForest

    @staticmethod
    def fit(examples: TrainingExamples) -> RandomForest:
        """Fit the forest, using histograms if the training set is large and bins into few cells."""
        if examples.train_rows > SHORT_HISTORY_ROWS:
            counts_df = _add_rounded_weight(examples.counted_train_side())
            bin_edges = compute_bin_edges(counts_df, _MAX_BINS, matches="count")
            cells_df = count_cells(counts_df, bin_edges, matches="count")
            if cells_df.count() <= min(MAX_CELLS, examples.train_rows // 2):
                model = HistogramRandomForest.fit(
                    cells_df, bin_edges, _SUBSAMPLING_RATE, examples.settings
                )
                return RandomForest(model)
        return RandomForest(
            _fit_on_rows(_add_rounded_weight(examples.train_side()), examples)
        )

    @staticmethod
    def load(path: str) -> RandomForest:
        """Load the forest saved at `path`."""
        spark = SparkSession.active()
        trees_path = f"{path}/{_COUNTED_TREES}"
        if FileSystemClient(spark).exists(trees_path):
            return RandomForest(
                HistogramRandomForest.from_frame(spark.read.parquet(trees_path))
            )
        return RandomForest(RandomForestRegressionModel.load(path))

    def save(self, path: str) -> None:
        """Write the forest to a new directory."""
        if isinstance(self.model, HistogramRandomForest):
            trees_df = SparkSession.active().createDataFrame(self.model.trees)
            trees_df.write.parquet(f"{path}/{_COUNTED_TREES}")
        else:
            self.model.save(path)

    def add_probability(self, df: DataFrame, name: str) -> DataFrame:
        """Add column `name` with the probability of label 1, predicted from `FEATURE_ARRAY`."""
        if isinstance(self.model, HistogramRandomForest):
            return df.withColumn(name, self.model.probability())
        predictions_df = self.model.transform(add_feature_vector(df))
        probability = predictions_df[MLLIB_COLUMNS["predictionCol"]]
        return predictions_df.select(*df.columns, probability.alias(name))

    def importances(self, spark: SparkSession, features: Sequence[str]) -> DataFrame:
        """Return each feature's normalized impurity-based importance and its rank (`place`)."""
        is_histogram = isinstance(self.model, HistogramRandomForest)
        values = (
            self.model.importances()
            if is_histogram
            else self.model.featureImportances.toArray()
        )
        importances = dict(zip(features, values.tolist(), strict=True))
        ranked_features = sorted(
            importances, key=lambda feature: (-importances[feature], feature)
        )
        return create_local_df(
            spark,
            [
                (feature, importances[feature], rank)
                for rank, feature in enumerate(ranked_features, start=1)
            ],
            "feature string, importance double, place int",
        )


def _add_rounded_weight(df: DataFrame) -> DataFrame:
    step = double_literal(_WEIGHT_STEP)
    return with_exprs(df, weight=f"rint(class_weight / {step}) * {step}")


def _fit_on_rows(
    weighted_df: DataFrame, examples: TrainingExamples
) -> RandomForestRegressionModel:
    settings = examples.settings
    regressor = RandomForestRegressor(
        numTrees=settings.forest_trees,
        maxDepth=settings.forest_depth,
        minInstancesPerNode=settings.forest_min_leaf,
        featureSubsetStrategy="sqrt",
        bootstrap=False,
        subsamplingRate=_SUBSAMPLING_RATE,
        maxBins=_MAX_BINS,
        # Node IDs evicted from the cache must be recomputed through all earlier tree levels.
        cacheNodeIds=examples.train_rows <= SHORT_HISTORY_ROWS,
        checkpointInterval=-1,
        seed=settings.seed,
        **MLLIB_COLUMNS,
    )
    return regressor.fit(
        repartition_deterministically(
            weighted_df, examples.identity, _DEFAULT_NUM_PARTITIONS
        )
    )
