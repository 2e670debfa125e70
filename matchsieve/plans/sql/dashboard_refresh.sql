-- uses: ensemble_scores
SELECT count(*) AS matches,
    count(*) FILTER (alert_level = 'high_alert') AS high_alerts,
    count(*) FILTER (alert_level = 'suspicious') AS suspicious,
    avg(integrity_score) AS mean_score,
    count(DISTINCT league_name) AS leagues,
    count(DISTINCT season) AS seasons
FROM ensemble_scores
