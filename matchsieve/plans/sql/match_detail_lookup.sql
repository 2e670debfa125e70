-- uses: ensemble_scores, league_processed
SELECT request_id, output_id, integrity_score, alert_level,
    coalesce(caption, alert_level) AS level_caption,
    CASE WHEN iso_score >= 70 THEN 3 WHEN iso_score >= 50 THEN 2 WHEN iso_score >= 30 THEN 1
         WHEN iso_score < 30 THEN 0 END AS iso_band,
    CASE WHEN rf_score >= 70 THEN 3 WHEN rf_score >= 50 THEN 2 WHEN rf_score >= 30 THEN 1
         WHEN rf_score < 30 THEN 0 END AS rf_band,
    CASE WHEN lr_score >= 70 THEN 3 WHEN lr_score >= 50 THEN 2 WHEN lr_score >= 30 THEN 1
         WHEN lr_score < 30 THEN 0 END AS lr_band,
    row_id, total_flags
FROM match_lookups
LEFT JOIN ensemble_scores USING (match_date, home_team, away_team)
LEFT JOIN league_processed USING (match_date, home_team, away_team)
LEFT JOIN display_labels ON label_code = alert_level
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY output_id) = 1
