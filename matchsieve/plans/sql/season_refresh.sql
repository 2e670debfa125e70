-- uses: downloaded_matches
SELECT row_id, NULL::BIGINT AS file_id, NULL::INT AS line_no, league_code, season, match_date,
    home_team, away_team, home_goals, away_goals, ft_result
FROM league_matches ANTI JOIN downloaded_matches USING (league_code, season)
UNION ALL
SELECT NULL, file_id, line_no, league_code, season, match_date,
    home_team, away_team, home_goals, away_goals, ft_result
FROM downloaded_matches
WHERE is_newest
