-- uses: league_clean
SELECT row_id, metric, metric_value,
    (metric_value - avg(metric_value) OVER alike) / nullif(stddev_pop(metric_value) OVER alike, 0)
        AS z_score
FROM (
    UNPIVOT (SELECT row_id, total_goals, total_fouls, total_corners FROM league_clean)
    ON total_goals, total_fouls, total_corners INTO NAME metric VALUE metric_value
)
WINDOW alike AS (PARTITION BY metric)
QUALIFY abs(z_score) > 2
