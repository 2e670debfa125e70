WITH matches AS (
    SELECT count(*) AS rows_checked,
        count(*) - count(match_date) AS date_null,
        count(*) - count(home_team) AS home_team_null,
        count(*) - count(away_team) AS away_team_null,
        count(*) FILTER (ft_result NOT IN ('H', 'D', 'A')) AS ft_result_domain,
        count(*) FILTER (ht_result NOT IN ('H', 'D', 'A')) AS ht_result_domain,
        count(*) FILTER (length(season) > 20
            OR greatest(length(home_team), length(away_team), length(referee)) > 100) AS text_too_long,
        count(*) - count(DISTINCT (match_date, home_team, away_team)) AS match_repeated
    FROM league_matches
), scores AS (
    SELECT count(*) AS rows_checked,
        count(*) - count(*) FILTER (isfinite(iso_raw) AND isfinite(rf_proba) AND isfinite(lr_proba))
            AS score_missing,
        count(*) FILTER (NOT EXISTS (
            SELECT 1 FROM league_matches m
            WHERE m.match_date = o.match_date AND m.home_team = o.home_team
                AND m.away_team = o.away_team)) AS score_orphan,
        count(*) - count(DISTINCT (match_date, home_team, away_team)) AS score_repeated
    FROM model_outputs o
)
SELECT check_name, rows_checked, violations, violations = 0 AS passed
FROM (
    (UNPIVOT matches ON COLUMNS(* EXCLUDE (rows_checked)) INTO NAME check_name VALUE violations)
    UNION ALL
    (UNPIVOT scores ON COLUMNS(* EXCLUDE (rows_checked)) INTO NAME check_name VALUE violations)
)
