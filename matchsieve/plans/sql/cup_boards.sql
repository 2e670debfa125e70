-- Every board with its status, and its events if it is readable.
SELECT *, CASE WHEN status = 'ok' THEN json_extract(json_text, '$.events[*]') END AS events
FROM (
    SELECT *,
        CASE WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
             WHEN json_text IS NULL OR NOT json_valid(json_text) THEN 'unreadable'
             WHEN json_type(json_text) = 'OBJECT' THEN 'ok' ELSE 'unreadable' END AS status
    FROM cup_scoreboards
)
