-- uses: league_processed
SELECT flag_count, count(row_id) AS matches,
    100 * count(row_id) / nullif((SELECT count(*) FROM league_processed), 0) AS pct
FROM (
    SELECT n::VARCHAR AS flag_count, n AS fewest, n AS most FROM range(8) AS counts(n)
    UNION ALL SELECT '3+', 3, 7
) LEFT JOIN league_processed ON total_flags BETWEEN fewest AND most
GROUP BY flag_count
