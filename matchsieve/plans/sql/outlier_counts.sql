-- uses: league_clean
WITH measured AS (
    UNPIVOT (SELECT total_goals, total_cards, total_fouls, odds_movement_abs_max FROM league_clean)
    ON COLUMNS(*) INTO NAME metric VALUE x
), shapes AS (
    SELECT metric, count(*) AS matches, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
        avg(x) AS centre, stddev_pop(x) AS deviation
    FROM measured
    GROUP BY metric
    HAVING count(*) >= 10
)
SELECT metric, matches, q1, q3, lower_fence, upper_fence,
    count(*) FILTER (x NOT BETWEEN lower_fence AND upper_fence) AS iqr_outliers,
    100 * iqr_outliers / matches AS iqr_pct,
    count(*) FILTER (deviation > 0 AND abs(x - centre) > 2 * deviation) AS z_outliers,
    100 * z_outliers / matches AS z_pct
FROM measured JOIN shapes USING (metric)
GROUP BY metric, matches, q1, q3, lower_fence, upper_fence
