-- The matches that are scored after a merge, with their form and flags.
-- uses: merged_rows as league_matches, league_processed
SELECT match_date, home_team, away_team, merge_action, stored_row_id AS row_id,
    home_goals, away_goals, ft_result, odds_movement_abs_max,
    home_win_streak, away_loss_streak, home_form_last5, away_form_last5, total_flags
FROM league_processed
