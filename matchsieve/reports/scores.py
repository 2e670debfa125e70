"""Summary metrics and chart data for scored matches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from matchsieve.config import ALERT_LEVELS
from matchsieve.functions.dates import format_month
from matchsieve.functions.numbers import percent
from matchsieve.operators.frames import (
    with_exprs,
    materialize,
    existing_columns,
    aggregate_exprs,
)
from matchsieve.operators.ordering import top_rows, add_row_number, with_running_total
from matchsieve.operators.sampling import draw_sample
from matchsieve.schemas import (
    MATCH_STRUCT,
    RESULT_COLUMNS,
    TEAM_COLUMNS,
    MatchKeys,
    get_score_key,
)

HIGH_ALERT_COUNT = "count_if(alert_level = 'high_alert')"
SUSPICIOUS_COUNT = "count_if(alert_level = 'suspicious')"

# Sum as integer hundredths so that the mean is deterministic regardless of row order.
MEAN_SCORE = "sum(bigint(rint(integrity_score * 100))) / (100 * greatest(count(*), 1))"

_SCORE_BIN_WIDTH = 2


def headline(scores: DataFrame) -> DataFrame:
    """Return a single row of KPIs for the dashboard header."""
    return aggregate_exprs(
        scores,
        matches="count(*)",
        high_alerts=HIGH_ALERT_COUNT,
        suspicious=SUSPICIOUS_COUNT,
        mean_score=MEAN_SCORE,
        leagues="count(DISTINCT league_name)",
        seasons="count(DISTINCT season)",
    )


def compute_run_metrics(scores: DataFrame) -> dict[str, float | None]:
    """Compute the metrics recorded in the run log for a scoring run."""
    agg_exprs = {"total_matches": "count(*)"}
    for level in ALERT_LEVELS:
        count_expr = f"count_if(alert_level = '{level}')"
        agg_exprs[f"alert_{level}_count"] = count_expr
        agg_exprs[f"alert_{level}_pct"] = percent(count_expr, "greatest(count(*), 1)")
    agg_exprs.update(
        avg_integrity_score=MEAN_SCORE, max_integrity_score="max(integrity_score)"
    )
    return aggregate_exprs(scores, **agg_exprs).first().asDict()


def alert_distribution(scores: DataFrame) -> DataFrame:
    """Return the count and percentage of each alert level, including levels with no matches."""
    level_structs = ", ".join(
        f"struct('{level}', {rank}, count_if(alert_level = '{level}'))"
        for rank, level in enumerate(ALERT_LEVELS, start=1)
    )
    counts_df = aggregate_exprs(
        scores, scores="count(*)", levels=f"array({level_structs})"
    )
    exploded_df = counts_df.selectExpr(
        "scores", "inline(levels) AS (alert_level, level_rank, matches)"
    )
    return with_exprs(exploded_df, pct=percent("matches", "greatest(scores, 1)")).drop(
        "scores"
    )


def add_level_labels(df: DataFrame, display_labels: DataFrame) -> DataFrame:
    """Add each alert level's `caption`, `icon` and `colour`; `caption` defaults to the level."""
    labels_df = display_labels.selectExpr(
        "label_code AS alert_level", "caption", "icon", "colour"
    )
    level_labels_df = labels_df.filter(col("alert_level").isin(*ALERT_LEVELS))
    return df.join(broadcast(level_labels_df), "alert_level", "left").selectExpr(
        *df.columns, "coalesce(caption, alert_level) AS caption", "icon", "colour"
    )


def league_comparison(scores: DataFrame) -> DataFrame:
    """Return the mean score, max score and high alert rate per league, ranked by mean score."""
    leagues_df = aggregate_exprs(
        scores.filter("league_name IS NOT NULL").groupBy("league_name"),
        matches="count(*)",
        mean_score=MEAN_SCORE,
        max_score="max(integrity_score)",
        high_alerts=HIGH_ALERT_COUNT,
        pct_high=percent(HIGH_ALERT_COUNT, "count(*)"),
    )
    return add_row_number(leagues_df, ["-round(mean_score, 9)", "league_name"])


def monthly_series(scores: DataFrame) -> DataFrame:
    """Return the match count, high alert count and mean score per match month."""
    return aggregate_exprs(
        with_exprs(scores, match_month=format_month("match_date")).groupBy(
            "match_month"
        ),
        matches="count(*)",
        high_alerts=HIGH_ALERT_COUNT,
        mean_score=MEAN_SCORE,
    )


def filter_domains(scores: DataFrame) -> DataFrame:
    """Return the distinct filter options, ranking leagues alphabetically and seasons newest first."""
    stack_expr = (
        "stack(2, 'league', league_name, 'season', season) AS (facet, facet_value)"
    )
    facets_df = (
        scores.selectExpr(stack_expr).filter("facet_value IS NOT NULL").distinct()
    )
    return with_running_total(facets_df, ["facet"], ["facet_value"]).selectExpr(
        "facet",
        "facet_value",
        "int(if(facet = 'season', total - before, before + 1)) AS place",
    )


def score_histogram(scores: DataFrame) -> DataFrame:
    """Return a score histogram per alert level, using the same bins from 0 to 100 for all levels."""
    width = _SCORE_BIN_WIDTH
    binned_df = with_exprs(
        scores, bin_no=f"least(int(integrity_score / {width}), {100 // width - 1})"
    )
    return aggregate_exprs(
        binned_df.groupBy("alert_level", "bin_no"),
        bin_low=f"double(bin_no * {width})",
        bin_high=f"double((bin_no + 1) * {width})",
        matches="count(*)",
    )


def top_suspicious(scores: DataFrame, limit: int = 20) -> DataFrame:
    """Return the matches with the highest integrity scores."""
    id_cols = get_score_key(scores)
    date_cols = existing_columns(scores, ["match_date", "kickoff"])
    selected_df = scores.select(
        *id_cols,
        *date_cols,
        *TEAM_COLUMNS,
        *RESULT_COLUMNS,
        "integrity_score",
        "alert_level",
    )
    return top_rows(selected_df, ["-integrity_score", *id_cols], limit)


def movement_goals_sample(
    matches: DataFrame, scores: DataFrame, size: int = 3000, seed: int = 42
) -> DataFrame:
    """Return a deterministic sample of clean matches with non-null movement, joined to scores."""
    id_cols = MatchKeys.of(matches).ordinal
    plot_cols = ["odds_movement_abs_max", "total_goals"]
    join_key_expr = f"{MATCH_STRUCT} AS match"
    eligible_df = materialize(
        matches.selectExpr(*id_cols, join_key_expr, *plot_cols).filter(
            "odds_movement_abs_max IS NOT NULL"
        )
    )
    population_size = eligible_df.count()
    sample_df = draw_sample(eligible_df, id_cols, size, population_size, seed)

    output_id_cols = existing_columns(scores, ["output_id"])
    score_cols = ["integrity_score", "alert_level"]
    joined_df = scores.selectExpr(join_key_expr, *output_id_cols, *score_cols).join(
        broadcast(sample_df), "match"
    )
    sample_size_expr = f"{min(size, population_size)}L AS sample_size"
    return joined_df.selectExpr(
        *id_cols, *output_id_cols, *plot_cols, *score_cols, sample_size_expr
    )
