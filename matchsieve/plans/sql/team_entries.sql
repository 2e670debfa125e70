-- Two entries per clean league match, with `step` rising through all of history.
-- uses: league_clean
WITH numbered AS (
    SELECT *, 2 * row_number() OVER (ORDER BY match_date NULLS LAST, row_id) AS turn
    FROM league_clean
)
SELECT row_id, season, turn, turn AS step, home_team AS team, home_goals AS scored,
    away_goals AS conceded, CASE ft_result WHEN 'H' THEN 'W' WHEN 'A' THEN 'L' ELSE 'D' END AS letter
FROM numbered
UNION ALL
SELECT row_id, season, turn, turn + 1, away_team, away_goals, home_goals,
    CASE ft_result WHEN 'A' THEN 'W' WHEN 'H' THEN 'L' ELSE 'D' END
FROM numbered
