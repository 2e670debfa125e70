-- Price movements, lowered to their 99th percentile where they exceed it.
-- uses: league_clean, movement_profile
SELECT 'movement' AS series, 50 AS n,
    least(odds_movement_abs_max, (SELECT p99_movement FROM movement_profile)) AS x
FROM league_clean
WHERE odds_movement_abs_max IS NOT NULL
