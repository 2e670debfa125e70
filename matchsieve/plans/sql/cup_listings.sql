-- Every listed event with its sides and its fate.
-- uses: cup_boards
WITH listed AS (
    SELECT *, json_extract(event, '$.competitions[0]') AS game,
        json_extract(event, '$.competitions[0].competitors[*]') AS sides,
        coalesce(event ->> '$.id', '') AS event_id,
        CASE WHEN regexp_full_match(event ->> '$.date', '\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d)?Z')
            THEN try_strptime(event ->> '$.date', ['%Y-%m-%dT%H:%MZ', '%Y-%m-%dT%H:%M:%SZ'])
            END AS kickoff
    FROM (
        SELECT board_id, season, unnest(events) AS event,
            generate_subscripts(events, 1)::INT AS event_no
        FROM cup_boards
    )
), sided AS (
    SELECT *,
        coalesce(list_filter(sides, lambda s: (s ->> '$.homeAway') = 'home')[1], sides[1]) AS home,
        coalesce(list_filter(sides, lambda s: (s ->> '$.homeAway') = 'away')[1], sides[2]) AS away
    FROM listed
), judged AS (
    SELECT *,
        CASE WHEN coalesce(len(sides), 0) < 2 THEN 'too_few_sides'
             WHEN (game ->> '$.status.type.completed') IS DISTINCT FROM 'true' THEN 'not_completed'
             WHEN NOT regexp_full_match(home ->> '$.score', '[0-9]{1,4}')
                OR NOT regexp_full_match(away ->> '$.score', '[0-9]{1,4}') THEN 'bad_score'
             END AS fault
    FROM sided
)
SELECT *,
    coalesce(fault, if(row_number() OVER copies = 1, 'kept', 'repeated')) AS fate
FROM judged
WINDOW copies AS (PARTITION BY event_id, fault ORDER BY kickoff NULLS LAST, board_id, event_no)
