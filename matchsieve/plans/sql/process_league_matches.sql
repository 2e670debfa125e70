-- uses: league_processed
SELECT row_id, season, league_code, match_date, home_team, away_team, home_goals, away_goals,
    ft_result, odds_movement_abs_max, total_cards, home_win_streak, COLUMNS('^flag_'), total_flags
FROM league_processed
