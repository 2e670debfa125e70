"""Batch lookups for the match detail view."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, transform

from matchsieve.config import DEFAULT_FLAG_RULES, FLAGS, SEVERITY_BANDS
from matchsieve.functions.numbers import double_literal
from matchsieve.operators.flags import raised_flag_names
from matchsieve.operators.frames import (
    with_exprs,
    materialize,
    existing_columns,
    literal_string_map,
)
from matchsieve.operators.joins import salted_join, prefilter_by_keys, hint_shuffle_join
from matchsieve.operators.ordering import first_per_key
from matchsieve.reports.scores import add_level_labels
from matchsieve.schemas import (
    MATCH_KEY,
    RESULT_COLUMNS,
    SCORE_COLUMNS,
    SIDES,
    MatchKeys,
    get_score_key,
)

# Key match metrics, each mapped to the condition under which it is highlighted.
HIGHLIGHT_CONDITIONS = {
    "total_goals": ">= 5",
    "odds_movement_abs_max": f"> {double_literal(DEFAULT_FLAG_RULES.movement_limit)}",
    "result_surprise": "= 1",
    "ht_result_changed": "= 1",
    "total_cards": ">= 7",
    "home_win_streak": f">= {DEFAULT_FLAG_RULES.streak_length}",
    "total_flags": ">= 2",
}

SEVERITY_BAND_EXPRS = {
    f"{model}_band": " + ".join(
        f"int({model}_score >= {threshold})" for threshold in SEVERITY_BANDS
    )
    for model in ("iso", "rf", "lr")
}

_FACT_SHEET_COLUMNS = (
    *RESULT_COLUMNS,
    "ht_result",
    *(
        f"{side}_{stat}"
        for stat in ("shots", "corners", "yellow_cards", "red_cards", "form_last5")
        for side in SIDES
    ),
    "home_win_streak",
    "away_loss_streak",
)


def add_flag_reasons(matches: DataFrame, display_labels: DataFrame) -> DataFrame:
    """Add the names, captions and explanations of each processed match's raised flags."""
    labels = display_labels.filter(col("label_code").isin(*FLAGS)).collect()
    captions = literal_string_map({label.label_code: label.caption for label in labels})
    explanations = literal_string_map(
        {label.label_code: label.explanation for label in labels}
    )
    return with_exprs(matches, flag_names=raised_flag_names(matches)).withColumns(
        {
            "captions": transform(
                "flag_names", lambda flag: coalesce(captions[flag], flag)
            ),
            "explanations": transform(
                "flag_names", lambda flag: coalesce(explanations[flag], lit(""))
            ),
        }
    )


def match_highlights(requests: DataFrame, matches: DataFrame) -> DataFrame:
    """Return one row per request and non-null key metric of the requested processed match."""
    id_cols = MatchKeys.of(matches).ordinal
    metrics = existing_columns(matches, HIGHLIGHT_CONDITIONS)
    stack_args = ", ".join(
        f"'{name}', double({name}), {name} {HIGHLIGHT_CONDITIONS[name]}"
        for name in metrics
    )
    unpivoted_df = _join_requests(requests, [matches]).selectExpr(
        "request_id",
        *id_cols,
        f"stack({len(metrics)}, {stack_args}) AS (metric, metric_value, highlighted)",
    )
    non_null_df = unpivoted_df.filter("metric_value IS NOT NULL")
    return non_null_df.select(
        "request_id", "metric", *id_cols, "metric_value", "highlighted"
    )


def match_fact_sheets(requests: DataFrame, matches: DataFrame) -> DataFrame:
    """Return both teams' goals, statistics and form for each request with a processed match."""
    output_cols = existing_columns(
        matches, [*MatchKeys.of(matches).ordinal, *_FACT_SHEET_COLUMNS]
    )
    return _join_requests(requests, [matches]).select("request_id", *output_cols)


def match_details(
    requests: DataFrame,
    scores: DataFrame,
    matches: DataFrame,
    display_labels: DataFrame,
) -> DataFrame:
    """Return one row per request with the match's first score, severity bands and flag count.

    The prefiltered scores are deduplicated by match key before the join, which avoids fan-out
    when a match has both many requests and many scores.
    """
    join_keys = list(MATCH_KEY)
    distinct_requests, (scores, matches) = _prefilter_by_requests(
        requests, [scores, matches]
    )
    output_id_cols = existing_columns(scores, ["output_id"])
    first_scores_df = with_exprs(
        first_per_key(scores, join_keys, get_score_key(scores)), SEVERITY_BAND_EXPRS
    )
    alerts_df = first_scores_df.select(
        *join_keys,
        *output_id_cols,
        "integrity_score",
        "alert_level",
        *SEVERITY_BAND_EXPRS,
    )
    flags_df = matches.select(*join_keys, *MatchKeys.of(matches).ordinal, "total_flags")

    joined_df = salted_join(
        distinct_requests, [alerts_df, flags_df], join_keys, ["request_id"], "left"
    )
    return add_level_labels(joined_df, display_labels).selectExpr(
        "request_id",
        *output_id_cols,
        "integrity_score",
        "alert_level",
        "caption AS level_caption",
        *SEVERITY_BAND_EXPRS,
        *flags_df.columns[len(join_keys) :],
    )


def explain_scores(
    scores: DataFrame, matches: DataFrame, display_labels: DataFrame
) -> DataFrame:
    """Enrich one run's scores for processed `matches` with bands, flag reasons and key metrics."""
    id_cols = list(MatchKeys.of(matches).ordinal)
    metrics = existing_columns(matches, HIGHLIGHT_CONDITIONS)
    highlight_exprs = ", ".join(
        f"if({name} {HIGHLIGHT_CONDITIONS[name]}, '{name}', NULL)" for name in metrics
    )
    reasons_df = add_flag_reasons(matches, display_labels).selectExpr(
        *id_cols,
        *("flag_names", "captions", "explanations", *metrics),
        f"array_compact(array({highlight_exprs})) AS highlighted",
    )
    alerts_df = with_exprs(
        add_level_labels(scores, display_labels), SEVERITY_BAND_EXPRS
    ).selectExpr(
        *id_cols,
        "league_name",
        *MATCH_KEY,
        *SCORE_COLUMNS,
        *SEVERITY_BAND_EXPRS,
        "caption AS level_caption",
    )
    return alerts_df.join(hint_shuffle_join(reasons_df), id_cols)


def join_explained_scores(
    requests: DataFrame, explained_scores: DataFrame
) -> DataFrame:
    """Left join distinct requests to `explained_scores`, leaving nulls for unmatched requests."""
    return _join_requests(requests, [explained_scores], "left")


def _join_requests(
    requests: DataFrame, match_dfs: list[DataFrame], how: str = "inner"
) -> DataFrame:
    """Join distinct requests to `match_dfs`, each of which must have one row per match."""
    return salted_join(
        *_prefilter_by_requests(requests, match_dfs), MATCH_KEY, ["request_id"], how
    )


def _prefilter_by_requests(
    requests: DataFrame, dfs: list[DataFrame]
) -> tuple[DataFrame, list[DataFrame]]:
    """Deduplicate requests and prefilter `dfs` to rows that may have a requested match key."""
    distinct_requests = materialize(
        requests.select("request_id", *MATCH_KEY).distinct()
    )
    return distinct_requests, prefilter_by_keys(
        dfs, distinct_requests.select(*MATCH_KEY)
    )
