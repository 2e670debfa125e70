"""The season calendar, and manifests that compare required downloads with those already landed."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from matchsieve.operators.frames import create_local_df, aggregate_exprs

# A new season begins in July. No source data is published for seasons before these years.
SEASON_ROLLOVER_MONTH = 7
FIRST_LEAGUE_YEAR = 2014
FIRST_CUP_YEAR = 2015

# Path of a league's season file relative to the landing directory, such as `2425/AB1.csv`.
LEAGUE_FILE_PATH_EXPR = (
    "concat(substr(season, 3, 2), right(season, 2), '/', league_code, '.csv')"
)

# Nearly all cup matches are played from Monday to Thursday.
QUICK_MODE_CONDITION = "weekday(match_day) <= 3"


@dataclass(frozen=True)
class Season:
    """The season that starts in the summer of `year`."""

    year: int

    @property
    def label(self) -> str:
        """The season label used in tables, such as `2024-2025`."""
        return f"{self.year}-{self.year + 1}"

    @property
    def code(self) -> str:
        """The season code used in file paths, such as `2425`."""
        return f"{self.year % 100:02d}{(self.year + 1) % 100:02d}"

    @property
    def cup_days(self) -> tuple[date, date]:
        """The inclusive date range in which cup matches are played."""
        return date(self.year, 9, 1), date(self.year + 1, 6, 1)


def get_recent_seasons(run_date: date, count: int, min_year: int) -> list[Season]:
    """Return up to `count` seasons, ending with the current season as of `run_date`."""
    current_start_year = run_date.year - (run_date.month < SEASON_ROLLOVER_MONTH)
    return [
        Season(year)
        for year in range(
            max(min_year, current_start_year - count + 1), current_start_year + 1
        )
    ]


def cup_day_condition(run_date: date, seasons: int) -> str:
    """Build a `match_day` predicate for cup days in the last `seasons` seasons, up to `run_date`."""
    date_ranges = (
        season.cup_days
        for season in get_recent_seasons(run_date, seasons, FIRST_CUP_YEAR)
    )
    conditions = [
        f"match_day BETWEEN DATE '{start}' AND DATE '{min(end, run_date)}'"
        for start, end in date_ranges
    ]
    return f"({' OR '.join(conditions) or 'false'})"


def list_required_league_files(
    leagues: DataFrame, run_date: date, seasons: int
) -> DataFrame:
    """Return one row per league and season to fetch, with its file path."""
    recent_seasons = get_recent_seasons(run_date, seasons, FIRST_LEAGUE_YEAR)
    map_entries = ", ".join(
        f"'{season.label}', '{season.code}'" for season in recent_seasons
    )
    league_seasons = leagues.selectExpr(
        "*",
        f"explode(cast(map({map_entries}) AS map<string, string>)) AS (season, season_code)",
    )
    path_expr = f"{LEAGUE_FILE_PATH_EXPR} AS file_path"
    return league_seasons.selectExpr(
        "league_code", "season", "season_code", "league_name", path_expr
    )


def build_league_manifest(
    leagues: DataFrame, downloads: DataFrame, run_date: date, seasons: int
) -> DataFrame:
    """Return one row per league and season to fetch, counting its downloads, valid or not."""
    required_files = list_required_league_files(leagues, run_date, seasons)
    download_stats = aggregate_exprs(
        downloads.groupBy("league_code", "season"),
        downloads="count(*)",
        last_fetched_at="max(fetched_at)",
    )
    return required_files.join(
        download_stats, ["league_code", "season"], "left"
    ).selectExpr(
        *required_files.columns,
        "coalesce(downloads, 0) AS downloads",
        "last_fetched_at",
    )


def build_cup_manifest(
    scoreboards: DataFrame, run_date: date, seasons: int
) -> DataFrame:
    """Return scoreboard counts for each cup day to fetch. Quick mode covers Monday to Thursday."""
    calendar = create_local_df(
        scoreboards.sparkSession,
        [
            (s.label, *s.cup_days)
            for s in get_recent_seasons(run_date, seasons, FIRST_CUP_YEAR)
        ],
        "season string, first_day date, last_day date",
    )
    days = calendar.selectExpr(
        "season", "explode(sequence(first_day, last_day)) AS match_day"
    )
    required_days = days.filter(f"match_day <= DATE '{run_date}'")
    scoreboard_counts = aggregate_exprs(
        scoreboards.groupBy("match_day"),
        boards="count(*)",
        answered="count_if(http_status = 200)",
    )
    return required_days.join(scoreboard_counts, "match_day", "left").selectExpr(
        "match_day",
        "season",
        f"{QUICK_MODE_CONDITION} AS quick_mode",
        "coalesce(boards, 0) AS boards",
        "coalesce(answered, 0) AS answered_boards",
    )
