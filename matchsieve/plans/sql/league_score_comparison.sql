-- uses: ensemble_scores
SELECT *, 100 * high_alerts / matches AS pct_high,
    row_number() OVER (ORDER BY round(mean_score, 9) DESC, league_name)::INT AS place
FROM (
    SELECT league_name, count(*) AS matches, avg(integrity_score) AS mean_score,
        max(integrity_score) AS max_score, count(*) FILTER (alert_level = 'high_alert') AS high_alerts
    FROM ensemble_scores
    WHERE league_name IS NOT NULL
    GROUP BY league_name
)
