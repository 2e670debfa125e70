-- The first complete row of each league match, tidied, with its features.
-- uses: league_features
SELECT *
FROM (
    SELECT * REPLACE (
        regexp_replace(home_team, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS home_team,
        regexp_replace(away_team, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS away_team,
        upper(regexp_replace(ft_result, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS ft_result)
    FROM league_features
)
WHERE home_goals IS NOT NULL AND away_goals IS NOT NULL AND ft_result IN ('H', 'D', 'A')
QUALIFY row_id = min(row_id) OVER (PARTITION BY match_date, home_team, away_team)
