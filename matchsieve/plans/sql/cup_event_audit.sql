-- uses: cup_boards, cup_listings
SELECT board_id, status, count(fate) AS listed_events,
    count(*) FILTER (fate = 'too_few_sides') AS too_few_sides,
    count(*) FILTER (fate = 'not_completed') AS not_completed,
    count(*) FILTER (fate = 'bad_score') AS bad_score,
    count(*) FILTER (fate = 'repeated') AS repeated,
    count(*) FILTER (fate = 'kept') AS kept
FROM cup_boards LEFT JOIN cup_listings USING (board_id)
GROUP BY board_id, status
