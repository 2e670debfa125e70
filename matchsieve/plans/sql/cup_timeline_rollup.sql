-- uses: cup_listings
WITH plays AS (
    SELECT event_id, play_no,
        (play ->> '$.team.id') IS NOT DISTINCT FROM (home ->> '$.id') AS at_home,
        CASE WHEN contains(lower(play ->> '$.type.text'), 'red') THEN 'red'
             WHEN contains(lower(play ->> '$.type.text'), 'yellow') THEN 'yellow' END AS card,
        (play ->> '$.scoringPlay') = 'true' AS goal,
        coalesce(play ->> '$.clock.displayValue', '') AS shown,
        coalesce((play ->> '$.clock.value')::DOUBLE, 0) <= 2700 AS early
    FROM (
        SELECT event_id, home, unnest(details) AS play, generate_subscripts(details, 1) AS play_no
        FROM (SELECT *, json_extract(game, '$.details[*]') AS details FROM cup_listings)
        WHERE fate = 'kept'
    )
)
SELECT event_id,
    count(*) FILTER (card = 'yellow' AND at_home)::INT AS home_yellow_cards,
    count(*) FILTER (card = 'yellow' AND NOT at_home)::INT AS away_yellow_cards,
    count(*) FILTER (card = 'red' AND at_home)::INT AS home_red_cards,
    count(*) FILTER (card = 'red' AND NOT at_home)::INT AS away_red_cards,
    coalesce(string_agg(shown, ',' ORDER BY play_no) FILTER (goal AND at_home), '')
        AS goal_minutes_home,
    coalesce(string_agg(shown, ',' ORDER BY play_no) FILTER (goal AND NOT at_home), '')
        AS goal_minutes_away,
    count(*) FILTER (goal AND early AND at_home)::INT AS ht_home_goals,
    count(*) FILTER (goal AND early AND NOT at_home)::INT AS ht_away_goals
FROM (SELECT event_id FROM cup_listings WHERE fate = 'kept') LEFT JOIN plays USING (event_id)
GROUP BY event_id
