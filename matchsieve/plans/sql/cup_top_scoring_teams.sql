-- uses: ingest_cup_scoreboards
SELECT row_number() OVER (ORDER BY sum(scored) DESC, count(*), team)::INT AS place, team,
    count(*) AS matches, sum(scored)::BIGINT AS goals, avg(scored) AS goals_per_match
FROM (
    SELECT home_team AS team, home_goals AS scored FROM ingest_cup_scoreboards
    UNION ALL
    SELECT away_team, away_goals FROM ingest_cup_scoreboards
)
WHERE team IS NOT NULL
GROUP BY team
QUALIFY place <= 15
