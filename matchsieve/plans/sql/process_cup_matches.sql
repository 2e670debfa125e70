-- uses: cup_processed
SELECT event_id, season, kickoff, home_team, away_team, ft_result, home_win_streak, away_loss_streak,
    home_form_last5, away_form_last5, total_cards, COLUMNS('^flag_'), total_flags
FROM cup_processed
