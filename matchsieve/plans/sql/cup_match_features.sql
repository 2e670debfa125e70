-- uses: ingest_cup_scoreboards, cup_timeline_rollup, cup_team_statistics
SELECT event_id,
    home_goals::BIGINT + away_goals AS total_goals,
    home_goals::BIGINT - away_goals AS goal_difference,
    ht_home_goals::BIGINT + ht_away_goals AS ht_total_goals,
    ['A', 'D', 'H'][sign(ht_home_goals - ht_away_goals) + 2] AS ht_result,
    (ht_result <> ft_result)::INT AS ht_result_changed,
    home_yellow_cards::BIGINT + away_yellow_cards + home_red_cards + away_red_cards AS total_cards,
    coalesce(home_fouls, 0) + coalesce(away_fouls, 0) AS total_fouls,
    coalesce(home_corners, 0) + coalesce(away_corners, 0) AS total_corners
FROM ingest_cup_scoreboards
JOIN cup_timeline_rollup USING (event_id)
JOIN cup_team_statistics USING (event_id)
