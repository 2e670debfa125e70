-- uses: ingest_cup_scoreboards, cup_event_context
SELECT country, count(*) AS matches,
    count(*) FILTER (home_goals > away_goals) AS home_wins,
    count(*) FILTER (home_goals = away_goals) AS draws,
    count(*) FILTER (home_goals < away_goals) AS away_wins,
    sum(home_goals + away_goals)::BIGINT AS total_goals
FROM ingest_cup_scoreboards JOIN cup_event_context USING (event_id)
WHERE country IS NOT NULL
GROUP BY country
