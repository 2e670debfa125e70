"""Write the exploratory analysis report and the dashboard tables."""

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from matchsieve.jobs import tables
from matchsieve.operators.frames import with_exprs, has_columns, materialize
from matchsieve.reports import cup, flags, outliers, prices, significance
from matchsieve.reports import scores as score_reports
from matchsieve.reports.alerts import notifications
from matchsieve.reports.coverage import align_cup_columns, coverage
from matchsieve.schemas import MATCH_KEY
from matchsieve.session import run_concurrently
from matchsieve.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_ODDS_MOVEMENT_COLUMN = "odds_movement_abs_max"

# Report sections for processed league matches: each builder and the optional columns it requires.
_LEAGUE_SECTIONS = {
    "odds_profile": (
        prices.odds_profile,
        "avg_odds_home",
        "avg_odds_draw",
        "avg_odds_away",
    ),
    "movement_profile": (prices.movement_profile, _ODDS_MOVEMENT_COLUMN),
    "home_odds_histograms": (prices.home_odds_histograms, "result_surprise"),
    "movement_histogram": (prices.movement_histogram, _ODDS_MOVEMENT_COLUMN),
    "flag_summary": (flags.flag_summary,),
    "flag_count_distribution": (flags.flag_count_distribution,),
    "league_mean_flags": (flags.league_mean_flags,),
    "flag_correlation": (flags.flag_correlation,),
    "goals_shapiro_wilk": (significance.goals_shapiro_wilk,),
    "goals_jarque_bera": (significance.goals_jarque_bera,),
    "movement_mann_whitney": (
        significance.movement_mann_whitney,
        _ODDS_MOVEMENT_COLUMN,
        "result_surprise",
    ),
    "league_flags_kruskal_wallis": (significance.league_flags_kruskal_wallis,),
    "half_time_chi_square": (significance.half_time_chi_square, "ht_result_changed"),
    "match_totals_spearman": (significance.totals_spearman, "total_cards"),
    "outlier_counts": (outliers.outlier_counts,),
}

_CUP_SECTIONS = {
    "cup_profile": cup.profile,
    "cup_result_distribution": cup.result_distribution,
    "cup_histograms": cup.histograms,
    "cup_top_home_teams": cup.top_home_teams,
}


def record_alerts(warehouse: Warehouse) -> DataFrame:
    """Upsert new alerts from the current league scores into the alerts table and return them.

    Every scoring run overwrites the scores, so the alerts table tracks what was already reported.
    """
    new_alerts = materialize(
        _select_alert_columns(notifications(warehouse.read(tables.LEAGUE_SCORES)))
    )
    if warehouse.exists(tables.ALERTS):
        existing_alerts = with_exprs(
            warehouse.read_near(tables.ALERTS, new_alerts), is_news="false"
        )
        all_alerts = existing_alerts.unionByName(with_exprs(new_alerts, is_news="true"))
        new_alerts = materialize(
            notifications(all_alerts, identity=["is_news"]).filter("is_news")
        )
    warehouse.upsert(
        tables.ALERTS, _select_alert_columns(new_alerts), [*MATCH_KEY, "alert_level"]
    )
    return _select_alert_columns(new_alerts)


def write_sections(
    warehouse: Warehouse, folder: str, sections: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, DataFrame]:
    """Build the sections concurrently and overwrite each section's table in `folder`."""

    def write_section(name: str) -> DataFrame:
        return warehouse.replace(f"{folder}/{name}", sections[name]())

    section_dfs = run_concurrently(
        warehouse.spark, *(partial(write_section, name) for name in sections)
    )
    return dict(zip(sections, section_dfs, strict=True))


def write_exploratory_report(warehouse: Warehouse) -> DataFrame:
    """Profile the raw cup and processed league tables, and return their coverage summary."""
    cup_matches = align_cup_columns(warehouse.read(tables.RAW_CUP))
    league_matches = warehouse.read(tables.PROCESSED_LEAGUE)

    sections = {
        name: partial(builder, cup_matches) for name, builder in _CUP_SECTIONS.items()
    }
    for name, (builder, *required_columns) in _LEAGUE_SECTIONS.items():
        if has_columns(league_matches, *required_columns):
            sections[name] = partial(builder, league_matches)
        else:
            log.warning(
                "Section %s is left out: it needs the columns %s",
                name,
                required_columns,
            )
    sections["coverage"] = lambda: coverage(league_matches, "league").union(
        coverage(cup_matches, "cup")
    )
    return write_sections(warehouse, tables.EXPLORATORY_REPORT, sections)["coverage"]


def refresh_dashboard(
    warehouse: Warehouse, scores_table: str = tables.LEAGUE_SCORES
) -> DataFrame:
    """Write the dashboard's chart and filter tables, and return its headline metrics.

    The cup tables are skipped if the raw cup table does not exist.
    """
    scores = warehouse.read(scores_table)
    league_matches = warehouse.read(tables.PROCESSED_LEAGUE)
    sections = {
        "headline": partial(score_reports.headline, scores),
        "filter_domains": partial(score_reports.filter_domains, scores),
        "score_histogram_by_level": partial(score_reports.score_histogram, scores),
        "league_score_comparison": partial(score_reports.league_comparison, scores),
        "monthly_score_series": partial(score_reports.monthly_series, scores),
        "odds_goals_scatter_sample": partial(
            score_reports.movement_goals_sample, league_matches, scores
        ),
    }
    if warehouse.exists(tables.RAW_CUP):
        cup_matches = align_cup_columns(warehouse.read(tables.RAW_CUP))
        sections["cup_coverage"] = partial(coverage, cup_matches, "cup")
        sections["cup_matches_by_country"] = partial(
            cup.matches_by_country, cup_matches
        )
    else:
        log.warning("No raw cup table: the dashboard is refreshed without cup matches")
    return write_sections(warehouse, tables.DASHBOARD, sections)["headline"]


def _select_alert_columns(alerts: DataFrame) -> DataFrame:
    alert_columns = ["integrity_score", "alert_level", "notice"]
    return alerts.select("scored_at", *MATCH_KEY, "league_name", *alert_columns)
