SELECT row_id, nullif(season, '') AS season, nullif(league_code, '') AS league_code, match_date,
    nullif(home_team, '') AS home_team, nullif(away_team, '') AS away_team,
    nullif(referee, '') AS referee, home_goals, away_goals, nullif(ft_result, '') AS ft_result,
    CASE WHEN NOT isnan(ps_home) THEN ps_home END AS ps_home,
    CASE WHEN NOT isnan(ps_close_home) THEN ps_close_home END AS ps_close_home
FROM league_matches
