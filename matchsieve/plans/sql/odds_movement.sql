-- uses: league_features
SELECT row_id, odds_movement_home, odds_movement_draw, odds_movement_away, odds_movement_abs_max
FROM league_features
