-- The values behind the three histograms of the home price.
-- uses: league_clean
WITH priced AS (
    SELECT greatest(avg_odds_home, 0) AS x, result_surprise
    FROM league_clean
    WHERE avg_odds_home IS NOT NULL
)
SELECT 'all' AS series, 50 AS n, x FROM priced
UNION ALL
SELECT CASE result_surprise WHEN 1 THEN 'surprise' ELSE 'expected' END, 40, x FROM priced
