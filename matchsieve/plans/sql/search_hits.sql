-- Every saved search with every score that it finds.
-- uses: ensemble_scores
SELECT search_id, page_no, match_date,
    count(*) OVER (PARTITION BY search_id) AS total_hits,
    output_id, strftime(match_date, '%Y-%m-%d') AS date_text, home_team, away_team,
    coalesce(home_goals::VARCHAR, '?') || ' - ' || coalesce(away_goals::VARCHAR, '?') AS score_display,
    league_name, season, integrity_score, alert_level
FROM (
    SELECT *,
        CASE WHEN try(regexp_matches('', lower(team_search))) IS NOT NULL THEN lower(team_search) END
            AS pattern
    FROM saved_searches
)
JOIN ensemble_scores
    ON (coalesce(len(league_names), 0) = 0 OR list_contains(league_names, league_name))
    AND (coalesce(len(seasons), 0) = 0 OR list_contains(seasons, season))
    AND (coalesce(len(alert_levels), 0) = 0 OR list_contains(alert_levels, alert_level))
    AND (coalesce(length(team_search), 0) < 2
        OR regexp_matches(lower(home_team), pattern) OR regexp_matches(lower(away_team), pattern))
