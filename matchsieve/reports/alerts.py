"""Analyst notifications for new and escalated alerts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from matchsieve.operators.frames import with_exprs
from matchsieve.operators.ordering import first_per_key
from matchsieve.schemas import MATCH_KEY, get_score_key


def notifications(scores: DataFrame, identity: Sequence[str] = ()) -> DataFrame:
    """Return suspicious and high-alert scores that exceed all earlier alert levels of their match.

    Matches are rescored repeatedly, so alerts are deduplicated to at most two per match: `notice`
    is `new` for the first alert, and `escalated` when a suspicious match becomes a high alert.
    Ties on `scored_at` are broken by the `identity` columns, which default to the key of `scores`.
    """
    identity = identity or get_score_key(scores)
    order_cols = ["scored_at", *identity]
    alerts = scores.filter("alert_level IN ('suspicious', 'high_alert')")
    first_per_level = first_per_key(alerts, [*MATCH_KEY, "alert_level"], order_cols)

    # At most two rows per match remain, so the window partitions are small.
    window = f"PARTITION BY {', '.join(MATCH_KEY)} ORDER BY {', '.join(order_cols)}"
    with_previous_level = with_exprs(
        first_per_level, earlier_level=f"lag(alert_level) OVER ({window})"
    )
    return with_previous_level.filter(
        "earlier_level IS DISTINCT FROM 'high_alert'"
    ).selectExpr(
        *identity,
        "scored_at",
        *MATCH_KEY,
        "league_name",
        "integrity_score",
        "alert_level",
        "if(earlier_level IS NULL, 'new', 'escalated') AS notice",
    )
