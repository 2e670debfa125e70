-- uses: cup_listings
WITH listed AS (
    SELECT event_id, side, unnest(stats) AS stat, generate_subscripts(stats, 1) AS stat_no
    FROM (
        SELECT event_id, unnest(['home', 'away']) AS side,
            json_extract(unnest([home, away]), '$.statistics[*]') AS stats
        FROM cup_listings
        WHERE fate = 'kept'
    )
), firsts AS (
    SELECT event_id, side || ' ' || (stat ->> '$.name') AS name,
        regexp_replace(stat ->> '$.displayValue', '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS shown,
        CASE WHEN shown IS NULL THEN (stat ->> '$.value')::DOUBLE
             WHEN regexp_full_match(shown, '[+-]?[0-9.]*[0-9][0-9.]*')
                THEN try_cast(shown AS DOUBLE) END AS x
    FROM listed
    QUALIFY stat_no = min(stat_no) OVER (PARTITION BY event_id, name)
)
SELECT event_id,
    max(x) FILTER (name = 'home foulsCommitted') AS home_fouls,
    max(x) FILTER (name = 'away foulsCommitted') AS away_fouls,
    max(x) FILTER (name = 'home wonCorners') AS home_corners,
    max(x) FILTER (name = 'away wonCorners') AS away_corners,
    max(x) FILTER (name = 'home shotsOnTarget') AS home_shots_on_target,
    max(x) FILTER (name = 'away shotsOnTarget') AS away_shots_on_target,
    max(x) FILTER (name = 'home possessionPct') AS home_possession,
    max(x) FILTER (name = 'away possessionPct') AS away_possession
FROM (SELECT event_id FROM cup_listings WHERE fate = 'kept') LEFT JOIN firsts USING (event_id)
GROUP BY event_id
