"""Reproducible training sets for the two MLlib models."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from matchsieve.models.scaling import FEATURE_ARRAY
from matchsieve.operators.frames import materialize, existing_columns

MLLIB_COLUMNS = {
    "featuresCol": "_vector",
    "labelCol": "label",
    "weightCol": "weight",
    "predictionCol": "_prediction",
}

# A model uses its default partition count unless the partitions would be too small or too large.
_MIN_ROWS_PER_TASK = 5_000
_MAX_ROWS_PER_TASK = 100_000


def add_feature_vector(df: DataFrame) -> DataFrame:
    """Add `FEATURE_ARRAY` as the vector column that MLlib expects."""
    return df.withColumn(
        MLLIB_COLUMNS["featuresCol"], array_to_vector(df[FEATURE_ARRAY])
    )


def repartition_deterministically(
    df: DataFrame, key_columns: Sequence[str], default_partitions: int
) -> DataFrame:
    """Repartition and sort weighted rows by `key_columns`, then add the feature vector.

    MLlib seeds and aggregates per partition. A deterministic layout makes the model depend only on
    the data, not on the storage layout or cluster size.
    """
    df = materialize(
        df.select(
            existing_columns(df, [*key_columns, FEATURE_ARRAY, "label", "weight"])
        )
    )
    row_count = df.count()
    num_partitions = max(
        min(row_count // _MIN_ROWS_PER_TASK + 1, default_partitions),
        row_count // _MAX_ROWS_PER_TASK,
    )
    # Array comparisons are slow. The first element resolves most of them with the same ordering.
    sort_prefix = [df[FEATURE_ARRAY][0]] if key_columns[0] == FEATURE_ARRAY else []
    return add_feature_vector(
        df.repartition(num_partitions, *key_columns).sortWithinPartitions(
            *sort_prefix, *key_columns
        )
    )
