-- uses: ingest_league_files
SELECT league_code, league_name, season, count(DISTINCT file_id) AS files, count(*) AS matches
FROM ingest_league_files
WHERE league_name IN (SELECT unnest(league_names) FROM saved_searches)
    OR league_code IN (SELECT unnest(league_names) FROM saved_searches)
GROUP BY league_code, league_name, season
