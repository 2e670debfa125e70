-- uses: downloaded_matches, league_clean
WITH incoming AS (
    SELECT *
    FROM (
        SELECT * REPLACE (
            regexp_replace(home_team, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS home_team,
            regexp_replace(away_team, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS away_team,
            upper(regexp_replace(ft_result, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS ft_result)
        FROM downloaded_matches
    )
    WHERE home_goals IS NOT NULL AND away_goals IS NOT NULL AND ft_result IN ('H', 'D', 'A')
    QUALIFY 1 = row_number() OVER (
        PARTITION BY match_date, home_team, away_team ORDER BY fetched_at DESC, file_id DESC, line_no)
)
SELECT coalesce(s.match_date, i.match_date) AS match_date,
    coalesce(s.home_team, i.home_team) AS home_team,
    coalesce(s.away_team, i.away_team) AS away_team,
    CASE WHEN s.row_id IS NULL THEN 'inserted'
         WHEN s.home_goals <> i.home_goals OR s.away_goals <> i.away_goals
            OR s.ft_result <> i.ft_result THEN 'updated'
         ELSE 'unchanged' END AS merge_action,
    s.row_id,
    if(merge_action = 'unchanged', s.season, i.season) AS season,
    if(merge_action = 'unchanged', s.league_code, i.league_code) AS league_code,
    if(merge_action = 'unchanged', s.home_goals, i.home_goals) AS home_goals,
    if(merge_action = 'unchanged', s.away_goals, i.away_goals) AS away_goals,
    if(merge_action = 'unchanged', s.ft_result, i.ft_result) AS ft_result
FROM league_clean s
FULL JOIN incoming i ON s.match_date IS NOT DISTINCT FROM i.match_date
    AND s.home_team = i.home_team AND s.away_team = i.away_team
