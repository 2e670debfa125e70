-- uses: league_processed
SELECT DISTINCT request_id, row_id, home_goals, away_goals, ft_result, ht_result,
    home_shots, away_shots, home_corners, away_corners, home_yellow_cards, away_yellow_cards,
    home_red_cards, away_red_cards, home_form_last5, away_form_last5, home_win_streak, away_loss_streak
FROM match_lookups JOIN league_processed USING (match_date, home_team, away_team)
