-- uses: ingest_cup_scoreboards
SELECT row_number() OVER (ORDER BY count(*) DESC, home_team)::INT AS place, home_team,
    count(*) AS home_matches
FROM ingest_cup_scoreboards
WHERE home_team IS NOT NULL
GROUP BY home_team
QUALIFY place <= 15
