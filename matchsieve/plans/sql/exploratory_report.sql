-- uses: all_competitions_matches
SELECT source, count(match_ref) AS matches,
    list_unique(list(home_team) || list(away_team))::BIGINT AS teams,
    count(DISTINCT season) AS seasons, count(DISTINCT league_name) AS competitions,
    min(match_date) AS first_date, max(match_date) AS last_date,
    avg(home_goals::BIGINT + away_goals) AS mean_total_goals
FROM (VALUES ('league'), ('cup')) AS sources(source)
LEFT JOIN all_competitions_matches USING (source)
GROUP BY source
