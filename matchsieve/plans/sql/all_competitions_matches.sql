-- uses: league_clean, ingest_cup_scoreboards, cup_event_context
SELECT 'league' AS source, row_id::VARCHAR AS match_ref,
    coalesce(league_name, league_code) AS league_name, season, match_date, home_team, away_team,
    home_goals, away_goals, ft_result, referee, NULL::VARCHAR AS stadium, NULL::BIGINT AS attendance
FROM league_clean LEFT JOIN leagues USING (league_code)
UNION ALL
SELECT 'cup', event_id, 'Cup', season, kickoff::DATE, home_team, away_team,
    home_goals, away_goals, ft_result, NULL, stadium, attendance
FROM ingest_cup_scoreboards JOIN cup_event_context USING (event_id)
