-- uses: cup_listings
SELECT event_id, board_id, event_no, season, kickoff,
    nullif(home ->> '$.team.displayName', '') AS home_team,
    nullif(away ->> '$.team.displayName', '') AS away_team,
    try_cast(coalesce(home ->> '$.score', '0') AS INT) AS home_goals,
    try_cast(coalesce(away ->> '$.score', '0') AS INT) AS away_goals,
    ['A', 'D', 'H'][sign(home_goals - away_goals) + 2] AS ft_result
FROM cup_listings
WHERE fate = 'kept'
