-- uses: downloaded_matches
SELECT league_code, season, file_id, count(*) AS matches,
    coalesce(sum(home_goals + away_goals), 0)::BIGINT AS total_goals,
    max(match_date) AS last_match_date
FROM downloaded_matches
WHERE is_newest
GROUP BY league_code, season, file_id
