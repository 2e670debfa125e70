-- uses: downloaded_matches as league_matches, league_features
SELECT file_id, line_no, season, league_code, coalesce(league_name, league_code) AS league_name,
    match_date, home_team, away_team, home_goals, away_goals, ft_result, avg_odds_home,
    result_surprise, odds_movement_abs_max, total_cards
FROM league_features LEFT JOIN leagues USING (league_code)
