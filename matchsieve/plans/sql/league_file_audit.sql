-- uses: csv_lines, csv_rows
SELECT file_id,
    CASE WHEN width IS NULL THEN 'empty' WHEN width < 5 THEN 'too_narrow'
         WHEN count(*) FILTER (fate = 'kept') = 0 THEN 'no_rows' ELSE 'ok' END AS status,
    coalesce(width, 0)::INT AS header_columns,
    count(fate) AS data_lines,
    count(*) FILTER (fate = 'overlong') AS overlong_lines,
    count(*) FILTER (fate = 'void') AS void_lines,
    count(*) FILTER (fate = 'teamless') AS teamless_lines,
    count(*) FILTER (fate = 'kept') AS kept_lines
FROM league_files
LEFT JOIN (SELECT file_id, len(cells) AS width FROM csv_lines WHERE is_header) USING (file_id)
LEFT JOIN csv_rows USING (file_id)
GROUP BY file_id, width
