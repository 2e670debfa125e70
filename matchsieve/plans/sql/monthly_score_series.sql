-- uses: ensemble_scores
SELECT coalesce(strftime(match_date, '%Y-%m'), 'NaT') AS match_month, count(*) AS matches,
    count(*) FILTER (alert_level = 'high_alert') AS high_alerts, avg(integrity_score) AS mean_score
FROM ensemble_scores
GROUP BY match_month
