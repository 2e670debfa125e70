-- uses: ensemble_scores
SELECT 'league' AS facet, league_name AS facet_value,
    row_number() OVER (ORDER BY league_name)::INT AS place
FROM (SELECT DISTINCT league_name FROM ensemble_scores WHERE league_name IS NOT NULL)
UNION ALL
SELECT 'season', season, row_number() OVER (ORDER BY season DESC)::INT
FROM (SELECT DISTINCT season FROM ensemble_scores WHERE season IS NOT NULL)
