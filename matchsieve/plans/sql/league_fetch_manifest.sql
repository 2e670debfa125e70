SELECT league_code, season, season_code, league_name,
    season_code || '/' || league_code || '.csv' AS file_path,
    count(file_id) AS downloads, timezone('UTC', max(fetched_at)) AS last_fetched_at
FROM (
    SELECT *, format('20{}-20{}', y, y + 1) AS season, format('{}{}', y, y + 1) AS season_code
    FROM (SELECT *, unnest(range(20, 25)) AS y FROM leagues)
) LEFT JOIN league_files USING (league_code, season)
GROUP BY league_code, season, season_code, league_name
