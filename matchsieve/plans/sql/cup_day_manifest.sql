SELECT match_day, format('{}-{}', y, y + 1) AS season, isodow(match_day) <= 4 AS quick_mode,
    count(board_id) AS boards, count(*) FILTER (http_status = 200) AS answered_boards
FROM (
    SELECT y,
        unnest(generate_series(make_date(y, 9, 1), make_date(y + 1, 6, 1), INTERVAL 1 DAY))::DATE
            AS match_day
    FROM range(2020, 2025) AS years(y)
) LEFT JOIN cup_scoreboards USING (match_day)
WHERE match_day <= DATE '2025-05-12'
GROUP BY match_day, y
