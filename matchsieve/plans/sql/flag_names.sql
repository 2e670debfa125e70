-- The seven flags in the order in which they are listed.
SELECT *
FROM (VALUES (1, 'flag_odds_movement'), (2, 'flag_result_surprise'), (3, 'flag_streak_break'),
    (4, 'flag_goals_anomaly_home'), (5, 'flag_goals_anomaly_away'), (6, 'flag_ht_result_changed'),
    (7, 'flag_cards_anomaly')) AS listed(flag_no, flag_name)
