"""Summary statistics for raw cup matches."""

from pyspark.sql import DataFrame

from matchsieve.functions.numbers import double_literal, percent
from matchsieve.operators.distribution import (
    unpivot_to_series,
    count_values,
    exact_quantile,
)
from matchsieve.operators.frames import with_exprs, materialize, aggregate_exprs
from matchsieve.operators.histograms import Bins, histogram
from matchsieve.operators.ordering import top_rows

_HISTOGRAMS = {
    "total_goals": Bins(11, (0, 11)),
    "total_cards": Bins(14, (0, 14)),
    "home_possession": Bins(20),
}


def profile(matches: DataFrame) -> DataFrame:
    """Return a single row of venue, goal and attendance statistics for the cup."""
    goal_cols = ["home_goals", "away_goals", "total_goals"]
    matches = materialize(
        matches.select("stadium", "country", *goal_cols, "attendance")
    )
    return aggregate_exprs(
        matches,
        matches="count(*)",
        stadiums="count(DISTINCT stadium)",
        countries="count(DISTINCT country)",
        mean_home_goals="avg(home_goals)",
        mean_away_goals="avg(away_goals)",
        mean_total_goals="avg(total_goals)",
        max_total_goals="max(total_goals)",
        mean_attendance="avg(attendance)",
        median_attendance=double_literal(exact_quantile(matches, "attendance", 0.5)),
        max_attendance="max(attendance)",
    )


def result_distribution(matches: DataFrame) -> DataFrame:
    """Return match counts and percentages by full-time result and by half-time result change."""
    facets_df = matches.selectExpr(
        """stack(2, 'ft_result', ft_result,
                    'ht_result_changed', string(ht_result_changed)) AS (facet, facet_value)"""
    )
    counts_df = aggregate_exprs(
        facets_df.groupBy("facet", "facet_value"), matches="count(*)"
    )
    return with_exprs(
        counts_df, pct=percent("matches", "sum(matches) OVER (PARTITION BY facet)")
    )


def histograms(matches: DataFrame) -> DataFrame:
    """Return histograms of goals, cards and home possession per match."""
    series_df = unpivot_to_series(matches, {metric: metric for metric in _HISTOGRAMS})
    histogram_df = histogram(materialize(count_values(series_df)), _HISTOGRAMS)
    return histogram_df.withColumnRenamed("series", "metric")


def top_home_teams(matches: DataFrame, limit: int = 15) -> DataFrame:
    """Return the teams with the most home matches."""
    by_home_team = matches.filter("home_team IS NOT NULL").groupBy("home_team")
    counts_df = aggregate_exprs(by_home_team, home_matches="count(*)")
    return top_rows(counts_df, ["-home_matches", "home_team"], limit)


def top_scoring_teams(matches: DataFrame, limit: int = 15) -> DataFrame:
    """Return the teams with the most home and away goals, breaking ties by fewest matches."""
    team_goals_df = matches.selectExpr(
        "stack(2, home_team, home_goals, away_team, away_goals) AS (team, scored)"
    )
    totals_df = aggregate_exprs(
        team_goals_df.filter("team IS NOT NULL").groupBy("team"),
        matches="count(*)",
        goals="sum(scored)",
        goals_per_match="avg(scored)",
    )
    return top_rows(totals_df, ["-goals", "matches", "team"], limit)


def matches_by_country(matches: DataFrame) -> DataFrame:
    """Return match, result and goal counts per host country."""
    return aggregate_exprs(
        matches.filter("country IS NOT NULL").groupBy("country"),
        matches="count(*)",
        home_wins="count_if(ft_result = 'H')",
        draws="count_if(ft_result = 'D')",
        away_wins="count_if(ft_result = 'A')",
        total_goals="sum(total_goals)",
    )
