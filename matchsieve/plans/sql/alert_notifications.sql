-- uses: ensemble_scores
SELECT output_id, scored_at, match_date, home_team, away_team, league_name, integrity_score,
       alert_level, if(worst_before = 0, 'new', 'escalated') AS notice
FROM (
    SELECT *, coalesce(max(severity) OVER (
        PARTITION BY match_date, home_team, away_team ORDER BY scored_at, output_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS worst_before
    FROM (
        SELECT s.*, o.scored_at,
               CASE alert_level WHEN 'high_alert' THEN 2 WHEN 'suspicious' THEN 1 ELSE 0 END AS severity
        FROM ensemble_scores s JOIN model_outputs o USING (output_id)))
WHERE severity > worst_before
