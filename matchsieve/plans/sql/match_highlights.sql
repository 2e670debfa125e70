-- uses: league_processed
SELECT request_id, metric, row_id, metric_value,
    CASE metric
        WHEN 'total_goals' THEN metric_value >= 5
        WHEN 'odds_movement_abs_max' THEN metric_value > 0.15::DOUBLE
        WHEN 'total_cards' THEN metric_value >= 7
        WHEN 'home_win_streak' THEN metric_value >= 5
        WHEN 'total_flags' THEN metric_value >= 2
        ELSE metric_value = 1 END AS highlighted
FROM (
    UNPIVOT (
        SELECT DISTINCT request_id, row_id, total_goals, odds_movement_abs_max, result_surprise,
            ht_result_changed, total_cards, home_win_streak, total_flags
        FROM match_lookups JOIN league_processed USING (match_date, home_team, away_team)
    ) ON COLUMNS(* EXCLUDE (request_id, row_id)) INTO NAME metric VALUE metric_value
)
