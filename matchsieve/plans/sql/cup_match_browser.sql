-- uses: ingest_cup_scoreboards, cup_event_context
SELECT search_id,
    row_number() OVER (PARTITION BY search_id ORDER BY kickoff DESC NULLS LAST, event_id) AS place,
    count(*) OVER (PARTITION BY search_id) AS total_hits,
    event_id, strftime(kickoff, '%Y-%m-%d') AS date_text, season, home_team, away_team,
    home_goals::VARCHAR || ' - ' || away_goals::VARCHAR AS score_display,
    ft_result, round_title, stadium, country, attendance
FROM (
    SELECT *,
        CASE WHEN try(regexp_matches('', lower(team_search))) IS NOT NULL THEN lower(team_search) END
            AS pattern
    FROM saved_searches
)
JOIN ingest_cup_scoreboards
    ON (coalesce(len(seasons), 0) = 0 OR list_contains(seasons, season))
    AND (coalesce(length(team_search), 0) < 2
        OR regexp_matches(lower(home_team), pattern) OR regexp_matches(lower(away_team), pattern))
JOIN cup_event_context USING (event_id)
QUALIFY (place - 1) // 20 + 1 = greatest(page_no, 1)
