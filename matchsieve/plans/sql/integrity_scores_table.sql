-- uses: accepted_matches, ensemble_scores, flag_reasons
SELECT match_id, output_id, integrity_score, alert_level,
    to_json(r.flag_names)::VARCHAR AS alert_reasons, false AS reviewed
FROM ensemble_scores
JOIN accepted_matches USING (match_date, home_team, away_team)
JOIN (SELECT output_id, scored_at FROM model_outputs) USING (output_id)
JOIN flag_reasons r USING (row_id)
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY scored_at DESC, output_id DESC) = 1
