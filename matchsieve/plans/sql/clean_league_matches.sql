-- uses: league_clean
SELECT row_id, season, league_code, match_date, home_team, away_team, home_goals, away_goals,
    ft_result,
    CASE WHEN isfinite(ps_home) THEN greatest(ps_home, 0) END AS ps_home,
    CASE WHEN isfinite(ps_draw) THEN greatest(ps_draw, 0) END AS ps_draw,
    CASE WHEN isfinite(ps_away) THEN greatest(ps_away, 0) END AS ps_away
FROM league_clean
