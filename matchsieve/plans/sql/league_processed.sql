-- The clean league matches with form and flags.
-- uses: league_clean, team_form_before_match
SELECT *,
    coalesce(odds_movement_abs_max > 0.15::DOUBLE, false)::INT AS flag_odds_movement,
    result_surprise AS flag_result_surprise,
    (home_win_streak >= 5 AND ft_result = 'A')::INT AS flag_streak_break,
    (home_goals > 4 * home_avg_goals_scored)::INT AS flag_goals_anomaly_home,
    (away_goals > 4 * away_avg_goals_scored)::INT AS flag_goals_anomaly_away,
    ht_result_changed AS flag_ht_result_changed,
    coalesce(total_cards > cards_limit, false)::INT AS flag_cards_anomaly,
    flag_odds_movement + flag_result_surprise + flag_streak_break + flag_goals_anomaly_home
        + flag_goals_anomaly_away + flag_ht_result_changed + flag_cards_anomaly AS total_flags
FROM (
    SELECT *, avg(total_cards) OVER () + 2 * stddev_samp(total_cards) OVER () AS cards_limit
    FROM league_clean
) JOIN team_form_before_match USING (row_id)
