-- uses: ensemble_scores
SELECT alert_level, level_rank, count(output_id) AS matches,
    100 * count(output_id) / greatest((SELECT count(*) FROM ensemble_scores), 1) AS pct,
    coalesce(any_value(caption), alert_level) AS caption,
    any_value(icon) AS icon,
    any_value(colour) AS colour
FROM (VALUES ('normal', 1), ('monitor', 2), ('suspicious', 3), ('high_alert', 4))
    AS levels(alert_level, level_rank)
LEFT JOIN ensemble_scores USING (alert_level)
LEFT JOIN display_labels ON label_code = alert_level
GROUP BY alert_level, level_rank
