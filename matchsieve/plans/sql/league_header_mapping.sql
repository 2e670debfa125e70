-- uses: csv_headers
SELECT season, source_header, name AS target_column, aliased, count(DISTINCT file_id) AS files,
    count(DISTINCT file_id) FILTER (sharing > 1) AS colliding_files
FROM (SELECT *, count(*) OVER (PARTITION BY file_id, name) AS sharing FROM csv_headers)
JOIN league_files USING (file_id)
GROUP BY season, source_header, name, aliased
