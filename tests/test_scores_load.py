"""Tests for loading the scores table: shuffle behavior, alert reasons and rejected rows."""

import json
from itertools import compress, product

from matchsieve.config import FLAGS
from matchsieve.jobs import tables
from matchsieve.jobs.relational import load_integrity_scores
from matchsieve.operators.frames import with_exprs, materialize
from matchsieve.operators.relational import (
    build_integrity_scores,
    join_scores_to_matches,
)
from matchsieve.schemas import MATCH_KEY
from tests.compare import rows_of

FLAG_COMBINATIONS = list(product((0, 1), repeat=len(FLAGS)))


def make_scores_and_matches(spark):
    rows = [(row_id, *flags) for row_id, flags in enumerate(FLAG_COMBINATIONS)]
    matches_df = with_exprs(
        spark.createDataFrame(rows, ["row_id", *FLAGS]),
        dict.fromkeys(("season", "away_team", "referee"), "'x'"),
        match_date="date'2024-01-01'",
        home_team="string(row_id)",
    )
    score_exprs = [
        "1D integrity_score",
        "'normal' alert_level",
        "timestamp'2024-01-02' scored_at",
    ]
    return matches_df.selectExpr("row_id", *MATCH_KEY, *score_exprs), matches_df


def test_matches_with_single_score_are_not_reshuffled(spark):
    def get_ids_per_partition(df):
        partition_assignments = (
            with_exprs(df, task="spark_partition_id()")
            .select("task", "match_id")
            .toPandas()
        )
        return {
            frozenset(ids) for _, ids in partition_assignments.groupby("task").match_id
        }

    joined_df = materialize(
        join_scores_to_matches(*make_scores_and_matches(spark)).repartition(5)
    )
    assert get_ids_per_partition(
        build_integrity_scores(joined_df)
    ) == get_ids_per_partition(joined_df)


def test_stores_all_alert_reasons_and_rejects_unmatched_score_with_its_key(
    spark, warehouse
):
    scores_df, matches_df = make_scores_and_matches(spark)
    unmatched_df = with_exprs(
        scores_df.where("row_id = 0"), row_id="-1L", home_team="'Nobody'"
    )
    loaded_df = load_integrity_scores(
        warehouse, scores_df.union(unmatched_df), matches_df
    )

    reasons = (
        json.dumps([*compress(FLAGS, flags)], separators=(",", ":"))
        for flags in FLAG_COMBINATIONS
    )
    assert sorted(rows_of(loaded_df.select("match_id", "alert_reasons"))) == list(
        enumerate(reasons)
    )
    expected_rejected_df = unmatched_df.selectExpr(
        "row_id", *MATCH_KEY, "'no_such_match'"
    )
    assert rows_of(warehouse.read(tables.REJECTED_SCORES)) == rows_of(
        expected_rejected_df
    )
