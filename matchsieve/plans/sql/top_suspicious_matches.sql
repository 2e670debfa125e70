-- uses: ensemble_scores
SELECT row_number() OVER (ORDER BY integrity_score DESC, output_id)::INT AS place, output_id,
    match_date, home_team, away_team, home_goals, away_goals, ft_result, integrity_score, alert_level
FROM ensemble_scores
QUALIFY place <= 20
