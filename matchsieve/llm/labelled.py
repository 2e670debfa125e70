"""Size-limited samples of labelled documents for training classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from matchsieve.llm.columns import whole_text
from matchsieve.operators.frames import materialize, aggregate_exprs
from matchsieve.operators.ordering import first_per_key
from matchsieve.operators.sampling import draw_sample


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_rows: int,
    seed: int = 42,
) -> DataFrame:
    """Return the `text` and `label` of at most `max_rows` documents, sampled by `doc_id` hash.

    Rows with a null label or id are dropped. Duplicate ids and duplicate texts keep their highest
    label. Texts are deduplicated so that repeated ones are not overweighted in training.
    """
    valid_labels = labels.select(
        "doc_id", col(label_column).cast("int").alias("label")
    ).dropna()
    valid_labels = materialize(
        aggregate_exprs(valid_labels.groupBy("doc_id"), label="max(label)")
    )
    sampled_labels = draw_sample(
        valid_labels, ["doc_id"], max_rows, valid_labels.count(), seed
    ).drop("place")
    texts = documents.select("doc_id", whole_text("text").alias("text"))
    examples = first_per_key(
        texts.join(broadcast(sampled_labels), "doc_id"), ["doc_id"], ["text"]
    )
    return materialize(
        first_per_key(examples.select("text", "label"), ["text"], ["label DESC"])
    )
