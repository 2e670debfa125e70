-- uses: newest_downloaded_matches as league_matches, top_flagged_matches
-- uses: recent_scoreboards as cup_scoreboards, cup_processed
SELECT 'league' AS source, * EXCLUDE (row_id) FROM top_flagged_matches
UNION ALL
SELECT 'cup',
    row_number() OVER (ORDER BY total_flags DESC, kickoff NULLS LAST, board_id, event_no)::INT AS place,
    season, kickoff::DATE, home_team, away_team, home_goals, away_goals, ft_result, total_flags,
    count(*) OVER ()
FROM cup_processed
WHERE total_flags >= 2
QUALIFY place <= 15
