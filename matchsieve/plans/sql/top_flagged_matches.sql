-- uses: league_processed
SELECT row_number() OVER (ORDER BY total_flags DESC, match_date NULLS LAST, row_id)::INT AS place,
    row_id, season, match_date, home_team, away_team, home_goals, away_goals, ft_result, total_flags,
    count(*) OVER () AS flagged_matches
FROM league_processed
WHERE total_flags >= 2
QUALIFY place <= 15
