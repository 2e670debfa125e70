-- uses: league_features
SELECT row_id, total_goals, goal_difference, ht_total_goals, second_half_home_goals,
    second_half_away_goals, ht_result_changed, total_shots, shot_accuracy_home, shot_accuracy_away,
    total_fouls, total_cards, total_corners
FROM league_features
