WITH scaled AS (
    SELECT *,
        1 - (iso_raw - min(iso_raw) OVER ()) / (max(iso_raw) OVER () - min(iso_raw) OVER () + 1e-8)
            AS iso
    FROM model_outputs
    WHERE isfinite(iso_raw) AND isfinite(rf_proba) AND isfinite(lr_proba)
), blended AS (
    SELECT *, least(100, greatest(0, 100 * (0.35 * iso + 0.40 * rf_proba + 0.25 * lr_proba))) AS score
    FROM scaled
)
SELECT output_id, match_date, home_team, away_team,
    round_even(score, 2) AS integrity_score,
    CASE WHEN score <= 30 THEN 'normal' WHEN score <= 60 THEN 'monitor'
         WHEN score <= 80 THEN 'suspicious' ELSE 'high_alert' END AS alert_level,
    round_even(100 * iso, 2) AS iso_score,
    round_even(100 * rf_proba, 2) AS rf_score,
    round_even(100 * lr_proba, 2) AS lr_score,
    home_goals, away_goals, ft_result, season, league_name
FROM blended
