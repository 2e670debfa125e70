"""Segment concatenated names such as `cheappills` into their most likely words.

The dictionary is a table of any size. Each name's substrings are joined against it, and the Viterbi
algorithm then finds the best path through the lattice of matching words.
"""

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from matchsieve.operators.frames import with_exprs, aggregate_exprs
from matchsieve.operators.joins import salted_join

MAX_WORD_CHARS = 20
MIN_WORD_CHARS = 2

# An out-of-vocabulary word costs the same as a word with count 1, plus this penalty per letter.
_UNKNOWN_LETTER_COST = math.log(10)


def segment_names(names: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Segment each distinct `name` (letters a to z) into `words` using a unigram model.

    Both inputs should be checkpointed. `word_counts` has one positive `count` per `word`. A span
    that contains no known word is left unsplit.
    """
    log_total = math.log(
        aggregate_exprs(word_counts, total="sum(count)").first().total or 1
    )
    # Binary slicing is independent of the name's length; the hash replaces the name as the join key.
    keyed = names.selectExpr("xxhash64(name) AS key", "name", "binary(name) AS letters")
    starts = with_exprs(keyed, start="explode(sequence(0, length(letters) - 1))")
    max_size = f"least({MAX_WORD_CHARS}, length(letters) - start)"
    spans = with_exprs(starts, size=f"explode(sequence(1, {max_size}))")
    substrings = spans.filter(f"size >= {MIN_WORD_CHARS}").selectExpr(
        "key", "start", "size", "string(substring(letters, start + 1, size)) AS word"
    )
    edge_expr = f"struct(start, start + size AS end, {log_total}D - ln(count) AS cost)"
    known_words = salted_join(
        substrings, [word_counts], ["word"], ["key", "start"]
    ).groupBy("key")
    lattices = keyed.join(
        aggregate_exprs(known_words, edges=f"collect_list({edge_expr})"), "key", "left"
    )

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = (
                [tuple(edge.values()) for edge in row.as_py() or ()]
                for row in batch["edges"]
            )
            name_lattices = zip(batch["name"].to_pylist(), edges, strict=True)
            words = [
                find_best_segmentation(name, lattice, log_total)
                for name, lattice in name_lattices
            ]
            yield pa.record_batch([batch["name"], pa.array(words)], ["name", "words"])

    return lattices.select("name", "edges").mapInArrow(
        segment_batches, "name string, words array<string>"
    )


def find_best_segmentation(
    name: str, edges: Iterable[tuple[int, int, float]], log_total: float
) -> list[str]:
    """Return the lowest-cost split of `name`, given the start, end and cost of each known word."""
    edges_by_end: list[list[tuple[int, float]]] = [[] for _ in range(len(name) + 1)]
    for start, end, cost in edges:
        edges_by_end[end].append((start, cost))

    # (cost, start of last word) for the best path, and for the best path ending in an unknown word.
    best, best_unknown = [(0.0, 0)], (math.inf, 0)
    for end in range(1, len(name) + 1):
        cost, start = min(best_unknown, (best[-1][0] + log_total, end - 1))
        best_unknown = (cost + _UNKNOWN_LETTER_COST, start)
        known_paths = (
            (best[start][0] + cost, start) for start, cost in edges_by_end[end]
        )
        best.append(min([best_unknown, *known_paths]))

    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]
