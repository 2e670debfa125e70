"""Filtering, sorting and pagination of scored matches and cup matches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import batched
from typing import NamedTuple

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    contains,
    inline,
    isnull,
    lit,
    rlike,
    when,
)

from matchsieve.errors import UnusableInputError
from matchsieve.operators.frames import (
    with_exprs,
    has_columns,
    create_local_df,
    union_all,
)
from matchsieve.operators.ordering import with_running_total
from matchsieve.reports.coverage import align_cup_columns
from matchsieve.schemas import TEAM_COLUMNS, get_score_key

PAGE_SIZE = 20
MIN_PATTERN_LENGTH = 2

# The filters in a batch are combined into one expression, which must stay small enough to compile.
_SEARCHES_PER_PASS = 100

_OUTPUT_COLUMNS = ("league_name", "season", "integrity_score", "alert_level")
_DISPLAY_EXPRS = {
    "date_text": "string(match_date)",
    "score_display": "array_join(array(string(home_goals), string(away_goals)), ' - ', '?')",
}
_CUP_OUTPUT_COLUMNS = (
    *("event_id", "date_text", "season", *TEAM_COLUMNS, "score_display", "ft_result"),
    *("round_title", "stadium", "country", "attendance"),
)

TABLE_COLUMNS = ("match_date", *TEAM_COLUMNS, "score_display", *_OUTPUT_COLUMNS)
SORT_COLUMNS = (*TABLE_COLUMNS, "home_goals", "away_goals")

# Ascending sort key that puts the newest match first and null dates last.
_NEWEST_FIRST_SORT_KEY = f"coalesce(-bigint(unix_date(match_date)), {2**62}L)"

# Keys for the hits of one search and ordering, and for a group of still-tied hits within them.
_LISTING_KEY = ["search_id", "sort_column", "descending"]
_TIE_GROUP_KEY = [*_LISTING_KEY, "earlier_hits"]
# Grouping key for the hits of one search that have the same value in a sort column.
_VALUE_GROUP_KEY = ["search_id", "skipped", "sort_column", "known", "value"]

_LOWER_TEAMS = {f"_lower_{team}": f"lower({team})" for team in TEAM_COLUMNS}
_MATCHED_SEARCHES_TYPE = "array<struct<search_id: bigint, skipped: bigint>>"


class Ordering(NamedTuple):
    """A sort column and direction. Nulls always sort last, and ties are ordered newest first."""

    column: str = "match_date"
    descending: bool = True


@dataclass(frozen=True)
class Search:
    """Filter criteria for scored matches and the requested page number.

    Empty lists and a `team_search` shorter than two characters are ignored. Otherwise `team_search`
    is a case-insensitive regex searched for in either team name; an invalid regex matches nothing.
    Set `literal` to match it as a plain substring instead.
    """

    search_id: int = 0
    league_names: Sequence[str | None] | None = None
    seasons: Sequence[str | None] | None = None
    alert_levels: Sequence[str | None] | None = None
    team_search: str | None = None
    page_no: int | None = None
    literal: bool = False

    @property
    def skipped_hits(self) -> int:
        """The page offset, i.e. the number of hits on earlier pages."""
        return (max(self.page_no or 1, 1) - 1) * PAGE_SIZE

    def condition(self, spark: SparkSession) -> Column:
        """Build this search's filter predicate, which requires the lower-cased team columns."""
        facets = {
            "league_name": self.league_names,
            "season": self.seasons,
            "alert_level": self.alert_levels,
        }
        condition = lit(True)
        for column, allowed_values in facets.items():
            if allowed_values:
                condition &= col(column).isin(list(allowed_values))
        if len(self.team_search or "") >= MIN_PATTERN_LENGTH:
            pattern = self.team_search.lower()
            if not (self.literal or _is_valid_pattern(spark, pattern)):
                return lit(False)
            match_fn = contains if self.literal else rlike
            home_condition, away_condition = (
                match_fn(team, lit(pattern)) for team in _LOWER_TEAMS
            )
            condition &= home_condition | away_condition
        return condition


def load_searches(saved_searches: DataFrame) -> Iterator[Search]:
    """Stream saved searches to the driver one partition at a time."""
    return (Search(**row.asDict()) for row in saved_searches.toLocalIterator())


def get_search_pages(
    scores: DataFrame,
    searches: Iterable[Search],
    sort_by: str = "match_date",
    descending: bool = True,
) -> DataFrame:
    """Return the requested page for each search, batching searches to share scans of `scores`.

    Accepts league or cup scores. Hits are sorted by `sort_by` with nulls last; ties are ordered
    newest first, then by input order.
    """
    id_cols = get_score_key(scores)
    output_cols = [
        *id_cols,
        "date_text",
        *TEAM_COLUMNS,
        "score_display",
        *_OUTPUT_COLUMNS,
    ]
    pages_df = _paginate(
        scores, searches, [Ordering(sort_by, descending)], id_cols, output_cols
    )
    return pages_df.drop("sort_column", "sort_direction")


def get_sorted_pages(
    scores: DataFrame, searches: Iterable[Search], orderings: Sequence[Ordering]
) -> DataFrame:
    """Return each search's page for every ordering, sharing scans of `scores` across orderings."""
    id_cols = get_score_key(scores)
    return _paginate(scores, searches, orderings, id_cols, [*id_cols, *TABLE_COLUMNS])


def get_cup_pages(cup_matches: DataFrame, searches: Iterable[Search]) -> DataFrame:
    """Return each search's page of stored raw cup matches, by latest kickoff and then event id.

    The cup is a single, unscored competition, so only the season and team filters apply.
    """
    cup_searches = (
        replace(search, league_names=None, alert_levels=None) for search in searches
    )
    tiebreakers = ["-unix_micros(kickoff)", "event_id"]
    pages_df = _paginate(
        cup_matches, cup_searches, [Ordering()], tiebreakers, _CUP_OUTPUT_COLUMNS
    )
    return pages_df.drop("sort_column", "sort_direction")


def _paginate(
    matches: DataFrame,
    searches: Iterable[Search],
    orderings: Sequence[Ordering],
    tiebreakers: Sequence[str],
    output_cols: Sequence[str],
) -> DataFrame:
    """Paginate hits without a global sort, so a deep page costs no more than the first.

    Only hits with the same sort value and date as a hit on the page are ranked, by `tiebreakers`.
    """
    if not orderings or any(column not in SORT_COLUMNS for column, _ in orderings):
        raise UnusableInputError(f"Hits can be sorted by {', '.join(SORT_COLUMNS)}")
    matches = (
        matches if has_columns(matches, "match_date") else align_cup_columns(matches)
    )
    tiebreaker_exprs = {
        f"_term_{index}": expr for index, expr in enumerate(tiebreakers)
    }
    matches = with_exprs(
        matches,
        _LOWER_TEAMS | _DISPLAY_EXPRS | tiebreaker_exprs,
        age=_NEWEST_FIRST_SORT_KEY,
    )

    def paginate_batch(batch: Sequence[Search]) -> DataFrame:
        candidates_df = _find_candidate_hits(
            matches, _matched_searches_expr(matches.sparkSession, batch), orderings
        )
        selected_df = candidates_df.select(
            *_TIE_GROUP_KEY, "skipped", "total_hits", *output_cols, *tiebreaker_exprs
        )
        cumulative_df = with_running_total(
            selected_df, _TIE_GROUP_KEY, list(tiebreaker_exprs)
        )
        ranked_df = with_exprs(cumulative_df, place="earlier_hits + before + 1")
        return ranked_df.filter(f"place - skipped BETWEEN 1 AND {PAGE_SIZE}")

    page_dfs = [
        paginate_batch(batch) for batch in batched(searches, _SEARCHES_PER_PASS)
    ] or [paginate_batch(())]
    direction_expr = "if(descending, 'desc', 'asc') AS sort_direction"
    return union_all(page_dfs).selectExpr(
        "search_id", "sort_column", direction_expr, "place", "total_hits", *output_cols
    )


def _find_candidate_hits(
    matches: DataFrame, matched_searches: Column, orderings: Sequence[Ordering]
) -> DataFrame:
    """Return hits tied on sort value and date with a hit on their page, with `earlier_hits`.

    The first pass counts hits per sort value. Skewed columns such as alert level can put most hits
    under one value, so a second pass counts each page's values by date. Only counts are shuffled.
    """
    sort_cols = list(dict.fromkeys(ordering.column for ordering in orderings))
    page_values_df = _filter_ties_on_page(
        _count_hits_by_value(
            _explode_hits(matches, matched_searches, sort_cols), orderings
        )
    )
    hits_df = _explode_hits(
        _prefilter_by_page_values(matches, sort_cols, page_values_df),
        matched_searches,
        sort_cols,
    )
    tied_df = hits_df.join(broadcast(page_values_df), _VALUE_GROUP_KEY)
    if sort_cols == ["match_date"]:
        return tied_df

    daily_counts_df = tied_df.groupBy(*page_values_df.columns, "age").count()
    cumulative_df = with_running_total(
        daily_counts_df, _TIE_GROUP_KEY, ["age"], "count"
    )
    page_dates_df = _filter_ties_on_page(
        with_exprs(cumulative_df, earlier_hits="earlier_hits + before").select(
            daily_counts_df.columns
        )
    )
    return hits_df.join(broadcast(page_dates_df), [*_VALUE_GROUP_KEY, "age"])


def _explode_hits(
    matches: DataFrame, matched_searches: Column, sort_cols: Sequence[str]
) -> DataFrame:
    """Explode to one row per match, matching search and sort column.

    `value` is the sort column cast to string. Dates and numbers also get a numeric key, `number`.
    """
    dtypes = dict(matches.dtypes)

    def build_sort_struct(column: str) -> str:
        numeric_expr = {"string": "NULL", "date": f"unix_date({column})"}.get(
            dtypes[column], column
        )
        return f"""struct('{column}' AS sort_column, {column} IS NOT NULL AS known,
            double({numeric_expr}) AS number, coalesce(string({column}), '') AS value)"""

    sort_values_df = with_exprs(
        matches, _values=f"array({', '.join(map(build_sort_struct, sort_cols))})"
    )
    hits_df = sort_values_df.select("*", inline(matched_searches)).filter(
        "search_id IS NOT NULL"
    )
    return hits_df.selectExpr("*", "inline(_values)")


def _matched_searches_expr(spark: SparkSession, searches: Sequence[Search]) -> Column:
    """Build an array with each search's id and page offset if the row matches it, else null."""

    def build_search_struct(search: Search) -> Column:
        search_struct = F.expr(
            f"struct({search.search_id:d}L, {search.skipped_hits:d}L)"
        )
        return when(search.condition(spark), search_struct)

    return array(*map(build_search_struct, searches)).cast(_MATCHED_SEARCHES_TYPE)


def _count_hits_by_value(
    hits_df: DataFrame, orderings: Sequence[Ordering]
) -> DataFrame:
    """Count hits per search, ordering and sort value, along with the number of preceding hits."""
    schema = "sort_column string, descending boolean"
    orderings_df = broadcast(
        create_local_df(hits_df.sparkSession, set(orderings), schema)
    )
    counts_df = (
        hits_df.groupBy(*_VALUE_GROUP_KEY, "number")
        .count()
        .join(orderings_df, "sort_column")
    )
    # Descending offsets are counted from the end, so their nulls sort first here to end up last.
    order_by = ["known = descending", "number", "value"]
    return with_running_total(counts_df, _LISTING_KEY, order_by, "count").selectExpr(
        *_VALUE_GROUP_KEY,
        "descending",
        "count",
        "if(descending, total - before - count, before) AS earlier_hits",
        "total AS total_hits",
    )


def _filter_ties_on_page(tie_counts_df: DataFrame) -> DataFrame:
    """Collect the tie groups that overlap their page; there are at most `PAGE_SIZE` per page."""
    overlaps_page = (
        f"earlier_hits < skipped + {PAGE_SIZE} AND earlier_hits + count > skipped"
    )
    on_page_df = tie_counts_df.filter(overlaps_page).drop("count")
    return create_local_df(
        tie_counts_df.sparkSession,
        on_page_df.collect(),
        on_page_df.schema.simpleString(),
    )


def _prefilter_by_page_values(
    matches: DataFrame, sort_cols: Sequence[str], page_values_df: DataFrame
) -> DataFrame:
    """Filter to the pages' sort values for predicate pushdown, if there is only one sort column."""
    if len(sort_cols) > 1:
        return matches
    [column] = sort_cols
    page_values = set(page_values_df.select("known", "value").collect())
    data_type = matches.schema[column].dataType
    predicate = col(column).isin(
        [lit(value).cast(data_type) for not_null, value in page_values if not_null]
    )
    return matches.filter(
        predicate
        if all(not_null for not_null, _ in page_values)
        else predicate | isnull(column)
    )


def _is_valid_pattern(spark: SparkSession, pattern: str) -> bool:
    """Validate the regex on the JVM, since Spark uses Java's regex dialect rather than Python's."""
    try:
        spark._jvm.java.util.regex.Pattern.compile(pattern)
    except IllegalArgumentException:
        return False
    return True
