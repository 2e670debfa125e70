"""Exact stratified train/test split with balanced class weights."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from matchsieve.config import DEFAULT_MODEL_SETTINGS, ModelSettings
from matchsieve.errors import UnusableInputError
from matchsieve.operators.frames import with_exprs
from matchsieve.operators.ordering import with_running_total
from matchsieve.operators.sampling import sample_key, sample_key_bounds

LABELS = (0, 1)
MIN_MATCHES_PER_LABEL = 2


@dataclass(frozen=True)
class Split:
    """A stratified train/test split defined by a sort key cutoff for each label.

    The sort key (`ticket`) is a row's sample key followed by its ID columns, so it is unique. A row
    is in the test set if its sort key is at most the `last_test_ticket` for its label.
    """

    ticket: str
    last_test_ticket: dict[int, list[int]]
    test_rows: dict[int, int]
    train_rows: dict[int, int]

    @staticmethod
    def draw(
        labeled_df: DataFrame,
        id_columns: Sequence[str],
        settings: ModelSettings = DEFAULT_MODEL_SETTINGS,
    ) -> Split:
        """Hold out `test_percent` of each label, rounded up. Scans `labeled_df` twice."""
        label_counts = dict(labeled_df.groupBy("label").count().collect())
        percent = settings.test_percent
        test_rows = {
            label: (count * percent + 99) // 100
            for label, count in label_counts.items()
        }
        bounds = {
            label: sample_key_bounds(test_rows[label], count)
            for label, count in label_counts.items()
        }
        lower, upper = (
            _case_by_label({k: f"{v[i]}L" for k, v in bounds.items()}) for i in (0, 1)
        )

        # Keys below the lower bound are only counted; keys within the bounds are ranked.
        sort_key = f"array({sample_key(id_columns, settings.seed, 'split')}, {', '.join(id_columns)})"
        keys_df = labeled_df.selectExpr("label", f"{sort_key} AS ticket").filter(
            f"ticket[0] <= {upper}"
        )
        collapsed_df = with_exprs(
            keys_df, ticket=f"if(ticket[0] < {lower}, array(), ticket)"
        )
        ranked_df = with_running_total(
            collapsed_df.groupBy("label", "ticket").count(),
            ["label"],
            ["ticket"],
            "count",
        )
        cutoffs_df = ranked_df.filter(
            f"before + count = {_case_by_label(test_rows)}"
        ).select("label", "ticket")
        train_rows = {
            label: count - test_rows[label] for label, count in label_counts.items()
        }
        return Split(sort_key, dict(cutoffs_df.collect()), test_rows, train_rows)

    def size(self, label: int) -> int:
        """Return the number of rows with `label` across the training and test sets."""
        return self.test_rows.get(label, 0) + self.train_rows.get(label, 0)

    def require_both_labels(self) -> None:
        """Raise unless both labels have enough rows for the training and test sets.

        The classifiers need at least one row of each label in each set.
        """
        for label in LABELS:
            if self.size(label) < MIN_MATCHES_PER_LABEL:
                raise UnusableInputError(
                    f"Training needs at least {MIN_MATCHES_PER_LABEL} matches of each label, "
                    f"but label {label} has {self.size(label)}"
                )

    def add_sides(self, labeled_df: DataFrame) -> DataFrame:
        """Add `side` (train or test), the per-label train and test counts, and `class_weight`."""
        cutoffs = {
            label: f"array({', '.join(f'{part}L' for part in sort_key)})"
            for label, sort_key in self.last_test_ticket.items()
        }
        label_train_rows = f"bigint({_case_by_label(self.train_rows)})"
        return with_exprs(
            labeled_df,
            side=f"if({self.ticket} <= {_case_by_label(cutoffs)}, 'test', 'train')",
            label_train_rows=label_train_rows,
            label_test_rows=f"bigint({_case_by_label(self.test_rows)})",
            class_weight=f"try_divide({sum(self.train_rows.values())}D, 2 * {label_train_rows})",
        )


def _case_by_label(values: Mapping[int, object]) -> str:
    when_clauses = " ".join(
        f"WHEN {label} THEN {values.get(label, 'NULL')}" for label in LABELS
    )
    return f"CASE label {when_clauses} END"
