-- uses: ensemble_scores
SELECT league_name, coalesce(strftime(match_date, '%Y-%m'), 'NaT') AS match_month,
    count(*) AS matches,
    count(*) FILTER (alert_level = 'suspicious') AS suspicious,
    count(*) FILTER (alert_level = 'high_alert') AS high_alerts,
    avg(integrity_score) AS mean_score
FROM ensemble_scores
WHERE league_name IS NOT NULL
GROUP BY league_name, match_month
