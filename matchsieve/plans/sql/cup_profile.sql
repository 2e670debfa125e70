-- uses: ingest_cup_scoreboards, cup_event_context
SELECT count(*) AS matches, count(DISTINCT stadium) AS stadiums, count(DISTINCT country) AS countries,
    avg(home_goals) AS mean_home_goals, avg(away_goals) AS mean_away_goals,
    avg(home_goals + away_goals) AS mean_total_goals,
    max(home_goals + away_goals)::BIGINT AS max_total_goals,
    avg(attendance) AS mean_attendance, median(attendance) AS median_attendance,
    max(attendance) AS max_attendance
FROM ingest_cup_scoreboards JOIN cup_event_context USING (event_id)
