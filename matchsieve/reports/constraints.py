"""Data quality audit of the raw tables against the relational tables' constraints."""

from pyspark.sql import DataFrame

from matchsieve.functions.numbers import is_finite
from matchsieve.functions.text import is_valid_result
from matchsieve.operators.ensemble import MODEL_OUTPUTS
from matchsieve.operators.frames import aggregate_exprs
from matchsieve.operators.relational import TEXT_TOO_LONG
from matchsieve.schemas import MATCH_KEY

# Row-level checks: each condition is true when the row violates the constraint.
_MATCH_CHECKS = {
    "date_null": "match_date IS NULL",
    "home_team_null": "home_team IS NULL",
    "away_team_null": "away_team IS NULL",
    "ft_result_domain": f"NOT {is_valid_result('ft_result')}",
    "ht_result_domain": f"NOT {is_valid_result('ht_result')}",
    "text_too_long": TEXT_TOO_LONG,
}
_SCORE_CHECKS = {
    "score_missing": f"({' AND '.join(map(is_finite, MODEL_OUTPUTS))}) IS NOT TRUE"
}


def audit_constraints(league_rows: DataFrame, model_outputs: DataFrame) -> DataFrame:
    """Return the number of rows checked and violations found for each constraint.

    Both tables are unioned and aggregated once by match key, which detects duplicates and
    orphaned scores without a join.
    """
    combined_df = _evaluate_checks(league_rows, "matches", _MATCH_CHECKS).unionByName(
        _evaluate_checks(model_outputs, "scores", _SCORE_CHECKS),
        allowMissingColumns=True,
    )
    count_cols = ["matches", "scores", *_MATCH_CHECKS, *_SCORE_CHECKS]
    per_match_df = aggregate_exprs(
        combined_df.groupBy(*MATCH_KEY), **{c: f"count_if({c})" for c in count_cols}
    )

    is_orphan = " OR ".join(
        ["matches = 0", *(f"{column} IS NULL" for column in MATCH_KEY)]
    )
    checks = {
        **{check: ("matches", check) for check in _MATCH_CHECKS},
        "match_repeated": ("matches", "greatest(matches - 1, 0)"),
        **{check: ("scores", check) for check in _SCORE_CHECKS},
        "score_orphan": ("scores", f"if({is_orphan}, scores, 0)"),
        "score_repeated": ("scores", "greatest(scores - 1, 0)"),
    }
    check_structs = ", ".join(
        f"struct('{check}', coalesce(sum({table}), 0), coalesce(sum({violation_expr}), 0))"
        for check, (table, violation_expr) in checks.items()
    )
    results_df = aggregate_exprs(
        per_match_df, checks=f"array({check_structs})"
    ).selectExpr("inline(checks) AS (check_name, rows_checked, violations)")
    return results_df.selectExpr("*", "violations = 0 AS passed")


def _evaluate_checks(df: DataFrame, table: str, checks: dict[str, str]) -> DataFrame:
    violation_exprs = (f"{condition} AS {check}" for check, condition in checks.items())
    return df.selectExpr(*MATCH_KEY, f"true AS {table}", *violation_exprs)
