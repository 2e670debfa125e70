-- uses: league_clean
SELECT outcome, count(price) AS matches, avg(price) AS mean_odds, median(price) AS median_odds
FROM (VALUES ('home'), ('draw'), ('away')) AS outcomes(outcome)
LEFT JOIN (
    SELECT outcome, greatest(stored, 0) AS price
    FROM (
        UNPIVOT (
            SELECT avg_odds_home AS home, avg_odds_draw AS draw, avg_odds_away AS away
            FROM league_clean
        ) ON home, draw, away INTO NAME outcome VALUE stored
    )
) USING (outcome)
GROUP BY outcome
