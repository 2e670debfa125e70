"""Train the integrity model and score processed matches with a new or saved model."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from matchsieve.config import (
    CUP_FEATURES,
    DEFAULT_MODEL_SETTINGS,
    LEAGUE_FEATURES,
    ModelSettings,
)
from matchsieve.jobs import tables
from matchsieve.jobs.reporting import write_sections
from matchsieve.jobs.run_log import log_run
from matchsieve.models.integrity import train
from matchsieve.models.labels import LABEL_INPUTS
from matchsieve.models.registry import load_model, save_model
from matchsieve.models.what_if import score_entries
from matchsieve.operators.frames import has_columns, existing_columns
from matchsieve.reports import scores as score_reports
from matchsieve.schemas import RESULT_COLUMNS, SCORE_COLUMNS, MatchKeys
from matchsieve.session import run_concurrently
from matchsieve.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelSpec:
    """A model's storage prefix, features, input and output tables, and training settings."""

    prefix: str
    features: tuple[str, ...]
    matches_table: str
    scores_table: str
    settings: ModelSettings = DEFAULT_MODEL_SETTINGS


LEAGUE_MODEL = ModelSpec(
    "league", LEAGUE_FEATURES, tables.PROCESSED_LEAGUE, tables.LEAGUE_SCORES
)
CUP_MODEL = ModelSpec("cup", CUP_FEATURES, tables.PROCESSED_CUP, tables.CUP_SCORES)
MODELS = {spec.prefix: spec for spec in (LEAGUE_MODEL, CUP_MODEL)}


def train_and_score(
    warehouse: Warehouse, spec: ModelSpec = LEAGUE_MODEL, run_id: str | None = None
) -> DataFrame:
    """Train on the processed table, overwrite the saved model and scores, and log the run."""
    matches = _select_required_columns(
        warehouse.read(spec.matches_table), [*spec.features, *LABEL_INPUTS]
    )
    training = train(
        matches, spec.features, spec.settings, _get_descriptive_columns(matches)
    )
    scored, _ = run_concurrently(
        warehouse.spark,
        training.scores,
        lambda: save_model(warehouse, spec.prefix, training.model),
    )
    report_folder = f"{tables.TRAINING_REPORT}/{spec.prefix}"

    def publish_scores() -> dict[str, float | None]:
        scores = _store_scores(warehouse, spec, scored)
        write_sections(warehouse, report_folder, _build_score_sections(scores))
        return score_reports.compute_run_metrics(scores)

    def evaluate_model() -> dict[str, float]:
        metrics = training.metrics()
        warehouse.replace(
            f"{report_folder}/holdout_class_report", training.holdout_quality
        )
        return metrics

    alert_metrics, model_metrics = run_concurrently(
        warehouse.spark, publish_scores, evaluate_model
    )
    parameters = {"model_prefix": spec.prefix, **training.parameters()}
    run_id = log_run(
        warehouse, "training", parameters, {**model_metrics, **alert_metrics}, run_id
    )
    log.info(
        "Run %s trained model '%s': %s; %s",
        run_id,
        spec.prefix,
        model_metrics,
        alert_metrics,
    )
    return warehouse.read(spec.scores_table)


def score_with_saved_model(
    warehouse: Warehouse, spec: ModelSpec = LEAGUE_MODEL, run_id: str | None = None
) -> DataFrame:
    """Score the processed table without retraining, overwrite the scores, and log the run."""
    matches = warehouse.read(spec.matches_table)
    model = load_model(warehouse, spec.prefix)
    scored = model.score_batch(
        _select_required_columns(matches, model.scaling.features)
    )
    scores = _store_scores(warehouse, spec, scored)
    alert_metrics = score_reports.compute_run_metrics(scores)
    run_id = log_run(
        warehouse, "scoring", {"model_prefix": spec.prefix}, alert_metrics, run_id
    )
    log.info("Run %s scored with model '%s': %s", run_id, spec.prefix, alert_metrics)
    return scores


def score_what_if(
    warehouse: Warehouse, entries: DataFrame, spec: ModelSpec = LEAGUE_MODEL
) -> DataFrame:
    """Score manually entered matches with the saved model, using its training batch's scale."""
    scored = score_entries(entries, load_model(warehouse, spec.prefix))
    return scored.select(
        "entry_id",
        "odds_movement_abs_max",
        "total_goals",
        "total_flags",
        *SCORE_COLUMNS,
    )


def _get_descriptive_columns(matches: DataFrame) -> list[str]:
    """Return the columns that identify and describe a match in the scores table."""
    keys = MatchKeys.of(matches)
    columns = [
        *keys.ordinal,
        "event_id",
        "season",
        "league_name",
        *keys.match,
        *RESULT_COLUMNS,
    ]
    return existing_columns(matches, [*columns, "total_flags", "label"])


def _select_required_columns(matches: DataFrame, input_columns: list[str]) -> DataFrame:
    return matches.select(
        existing_columns(matches, [*_get_descriptive_columns(matches), *input_columns])
    )


def _store_scores(
    warehouse: Warehouse, spec: ModelSpec, scored: DataFrame
) -> DataFrame:
    scores = scored.selectExpr(
        *_get_descriptive_columns(scored),
        *SCORE_COLUMNS,
        "current_timestamp() AS scored_at",
    )
    return warehouse.replace(spec.scores_table, scores, by_season=True)


def _build_score_sections(scores: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    sections = {
        "alert_distribution": partial(score_reports.alert_distribution, scores),
        "top_suspicious_matches": partial(score_reports.top_suspicious, scores),
    }
    if has_columns(scores, "league_name"):
        sections["league_score_comparison"] = partial(
            score_reports.league_comparison, scores
        )
    return sections
