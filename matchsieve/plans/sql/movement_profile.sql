-- uses: league_clean
SELECT count(x) AS matches, avg(x) AS mean_movement, median(x) AS median_movement,
    quantile_cont(x, 0.95) AS p95_movement, quantile_cont(x, 0.99) AS p99_movement,
    max(x) AS max_movement, count(*) FILTER (x > 0.15::DOUBLE) AS over_limit,
    100 * avg((x > 0.15::DOUBLE)::INT) AS pct_over_limit
FROM (SELECT odds_movement_abs_max AS x FROM league_clean)
