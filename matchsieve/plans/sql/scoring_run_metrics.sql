-- uses: ensemble_scores, alert_distribution
SELECT 'total_matches' AS metric, count(*)::DOUBLE AS metric_value FROM ensemble_scores
UNION ALL SELECT 'alert_' || alert_level || '_count', matches FROM alert_distribution
UNION ALL SELECT 'alert_' || alert_level || '_pct', pct FROM alert_distribution
UNION ALL SELECT 'avg_integrity_score', avg(integrity_score) FROM ensemble_scores
UNION ALL SELECT 'max_integrity_score', max(integrity_score) FROM ensemble_scores
