"""Summary statistics and histograms of consensus odds and odds movement for clean matches."""

from pyspark.sql import DataFrame

from matchsieve.config import DEFAULT_FLAG_RULES
from matchsieve.functions.numbers import double_literal, percent
from matchsieve.operators.distribution import (
    COUNT,
    MEAN,
    unpivot_to_series,
    count_values,
    frequency_table,
    quantile,
)
from matchsieve.operators.frames import (
    with_exprs,
    create_local_df,
    materialize,
    group_by_sketch_shard,
    aggregate_exprs,
)
from matchsieve.operators.histograms import Bins, histogram
from matchsieve.schemas import OUTCOMES

_MOVEMENT_SERIES = {"movement": "odds_movement_abs_max"}

_ESTIMATED_PERCENTILES = (25, 50, 75, 95, 99)

# Each shard is summarised by evenly spaced quantiles, so the relative rank error of an estimate
# is at most 1 / _SKETCH_ACCURACY + 1 / (2 * _SHARD_QUANTILES).
_SKETCH_ACCURACY = 2500
_SHARD_QUANTILES = 1000


def odds_profile(matches: DataFrame) -> DataFrame:
    """Return the mean and exact median consensus odds for each outcome."""
    odds_df = unpivot_to_series(
        matches, {outcome: f"avg_odds_{outcome}" for outcome in OUTCOMES}
    )
    stats_df = aggregate_exprs(
        frequency_table(odds_df).groupBy("series"),
        matches=COUNT,
        mean_odds=MEAN,
        median_odds=quantile(0.5),
    )
    outcomes_df = create_local_df(matches.sparkSession, zip(OUTCOMES), "series string")
    profile_df = outcomes_df.join(stats_df, "series", "left").fillna(0, ["matches"])
    return profile_df.withColumnRenamed("series", "outcome")


def movement_profile(
    matches: DataFrame, limit: float = DEFAULT_FLAG_RULES.movement_limit
) -> DataFrame:
    """Summarise odds movement in one row: mean, exact quantiles, max and share above `limit`."""
    over_limit_count = (
        f"coalesce(sum(if(value > {double_literal(limit)}, frequency, 0)), 0)"
    )
    return aggregate_exprs(
        frequency_table(unpivot_to_series(matches, _MOVEMENT_SERIES)),
        matches=COUNT,
        mean_movement=MEAN,
        median_movement=quantile(0.5),
        p95_movement=quantile(0.95),
        p99_movement=quantile(0.99),
        max_movement="max(value)",
        over_limit=over_limit_count,
        pct_over_limit=percent(over_limit_count, COUNT),
    )


def estimate_movement_quantiles(matches: DataFrame) -> DataFrame:
    """Estimate movement quantiles per season and overall (`all`), using sketches to avoid a sort."""
    movement_df = matches.selectExpr("season", "odds_movement_abs_max AS movement")
    movement_df = movement_df.filter("movement IS NOT NULL")
    shard_probabilities = ", ".join(
        f"{(n + 0.5) / _SHARD_QUANTILES}D" for n in range(_SHARD_QUANTILES)
    )
    shards_df = aggregate_exprs(
        group_by_sketch_shard(movement_df, "season"),
        size="count(*)",
        highest="max(movement)",
        quantiles=f"percentile_approx(movement, array({shard_probabilities}), {_SKETCH_ACCURACY})",
    )
    quantiles_df = materialize(shards_df).selectExpr(
        "*", "posexplode(quantiles) AS (index, movement)"
    )
    probabilities = ", ".join(
        double_literal(percentile / 100) for percentile in _ESTIMATED_PERCENTILES
    )
    agg_exprs = {
        "matches": "coalesce(sum(if(index = 0, size, 0)), 0)",
        "estimates": f"percentile(movement, array({probabilities}), size)",
        "max_movement": "max(highest)",
    }
    seasons_df = aggregate_exprs(quantiles_df.groupBy("season"), **agg_exprs)
    return seasons_df.union(
        aggregate_exprs(quantiles_df, season="'all'", **agg_exprs)
    ).selectExpr(
        "season",
        "matches",
        *(
            f"estimates[{index}] AS p{p}"
            for index, p in enumerate(_ESTIMATED_PERCENTILES)
        ),
        "max_movement",
    )


def home_odds_histograms(matches: DataFrame) -> DataFrame:
    """Return histograms of consensus home odds for all matches, expected results and surprises."""
    series_exprs = {
        "all": "avg_odds_home",
        "expected": "if(result_surprise = 0, avg_odds_home, NULL)",
        "surprise": "if(result_surprise = 1, avg_odds_home, NULL)",
    }
    counts_df = materialize(count_values(unpivot_to_series(matches, series_exprs)))
    return histogram(
        counts_df, {"all": Bins(50), "expected": Bins(40), "surprise": Bins(40)}
    )


def movement_histogram(matches: DataFrame) -> DataFrame:
    """Return a histogram of odds movement, capped at p99 so outliers do not stretch the bins."""
    freq_df = frequency_table(unpivot_to_series(matches, _MOVEMENT_SERIES))
    p99 = aggregate_exprs(freq_df, ceiling=quantile(0.99)).first().ceiling
    winsorised_df = with_exprs(freq_df, value=f"least(value, {double_literal(p99)})")
    return histogram(winsorised_df, {"movement": Bins(50)}).drop("series")
