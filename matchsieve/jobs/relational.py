"""Load the relational tables. Each load overwrites its table, so reruns are idempotent."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from matchsieve.jobs import tables
from matchsieve.operators import relational
from matchsieve.operators.frames import with_exprs, materialize
from matchsieve.schemas import (
    LEAGUE_PRICE_COLUMNS,
    MATCH_KEY,
    MATCH_STATS,
    get_score_key,
)
from matchsieve.session import run_concurrently
from matchsieve.sources.warehouse import Warehouse

# Tables derived from the league history, each mapped to its transform and the columns it needs
# in addition to the match key and result columns.
_HISTORY_TABLES = {
    tables.MATCHES: (relational.match_rows, relational.MATCH_DETAILS),
    tables.REJECTED_MATCHES: (relational.rejected, ()),
    tables.BETTING_ODDS: (relational.betting_odds_rows, LEAGUE_PRICE_COLUMNS),
    tables.MATCH_STATS: (relational.match_stats_rows, MATCH_STATS),
    tables.TEAM_FORM: (relational.team_form_rows, ()),
}


def load_history(
    warehouse: Warehouse,
    history: DataFrame,
    table_names: Sequence[str] = tuple(_HISTORY_TABLES),
) -> None:
    """Load the given tables: matches, rejected matches, odds, statistics and team form.

    Matches are deduplicated once for all tables, so every `match_id` refers to a loaded match.
    """
    columns = [column for table in table_names for column in _HISTORY_TABLES[table][1]]
    matches = materialize(relational.build_candidate_matches(history, columns))

    def load_table(table: str) -> None:
        transform, _ = _HISTORY_TABLES[table]
        by_season = table == tables.MATCHES
        warehouse.replace(table, transform(matches), by_season, shuffled=True)

    run_concurrently(
        warehouse.spark, *(partial(load_table, table) for table in table_names)
    )


def load_integrity_scores(
    warehouse: Warehouse, scores: DataFrame, processed_matches: DataFrame
) -> DataFrame:
    """Load each match's latest score and its reasons, and quarantine unmatched scores."""
    # Only the quarantine table needs the date and teams, so null them out for matched scores.
    key_exprs = {
        column: f"if(match_id IS NULL, {column}, NULL)" for column in MATCH_KEY
    }
    joined = materialize(
        with_exprs(
            relational.join_scores_to_matches(scores, processed_matches), key_exprs
        )
    )
    unmatched = joined.filter("match_id IS NULL").selectExpr(
        *get_score_key(scores), *MATCH_KEY, "'no_such_match' AS reason"
    )
    stored_scores, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(
            tables.INTEGRITY_SCORES, relational.build_integrity_scores(joined)
        ),
        lambda: warehouse.replace(tables.REJECTED_SCORES, unmatched),
    )
    return stored_scores
