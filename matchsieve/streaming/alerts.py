"""Streaming aggregation of model outputs into monthly alert metrics."""

import json
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from matchsieve.functions.dates import format_month
from matchsieve.jobs import tables
from matchsieve.operators.ensemble import (
    AnomalyRange,
    add_scores,
    filter_complete_outputs,
)
from matchsieve.operators.frames import with_exprs, aggregate_exprs
from matchsieve.reports.scores import HIGH_ALERT_COUNT, MEAN_SCORE, SUSPICIOUS_COUNT
from matchsieve.sources.warehouse import Warehouse
from matchsieve.streaming.runner import maintain


def get_or_create_anomaly_range(
    warehouse: Warehouse, known_outputs_df: DataFrame
) -> AnomalyRange:
    """Return the anomaly range computed from `known_outputs_df` when the stream first started.

    The range is persisted so that a restarted stream uses the same scale as its existing metrics.
    """
    path = warehouse.path(f"{tables.LIVE_MONTHLY_ALERTS}_scale.json")
    if not warehouse.files.exists(path):
        anomaly_range = AnomalyRange.of(filter_complete_outputs(known_outputs_df))
        warehouse.files.create_text(path, json.dumps(asdict(anomaly_range)))
    return AnomalyRange(**json.loads(warehouse.files.read_text(path)))


def maintain_monthly_alerts(
    warehouse: Warehouse,
    outputs_df: DataFrame,
    anomaly_range: AnomalyRange,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain match counts, alert counts and mean score per league and match month.

    State is one row per league and month, so no watermark is needed and late data is never dropped.
    """
    scores_df = add_scores(outputs_df, anomaly_range).filter("league_name IS NOT NULL")
    monthly_df = aggregate_exprs(
        with_exprs(scores_df, match_month=format_month("match_date")).groupBy(
            "league_name", "match_month"
        ),
        matches="count(*)",
        suspicious=SUSPICIOUS_COUNT,
        high_alerts=HIGH_ALERT_COUNT,
        mean_score=MEAN_SCORE,
    )

    def write_batch(metrics_df: DataFrame, _batch_id: int) -> None:
        warehouse.replace(tables.LIVE_MONTHLY_ALERTS, metrics_df)

    return maintain(
        warehouse,
        tables.LIVE_MONTHLY_ALERTS,
        monthly_df,
        write_batch,
        trigger_interval,
        "complete",
    )
