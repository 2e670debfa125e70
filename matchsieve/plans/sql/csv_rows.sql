-- Every line below a usable header, with its values by column name and its fate.
-- uses: csv_lines, csv_headers
WITH named AS (
    SELECT file_id, line_no, name,
        arg_min(cells[cell_no], cell_no) FILTER (cells[cell_no] <> '') AS cell,
        count(*) AS headers,
        count(*) FILTER (cell_no <= 5 AND cells[cell_no] <> '') AS leading_values,
        any_value(len(cells)) AS width
    FROM csv_lines JOIN csv_headers USING (file_id)
    WHERE NOT is_header
    GROUP BY file_id, line_no, name
)
SELECT file_id, line_no, map(list(name), list(cell)) AS written,
    map(list(name), list(regexp_replace(cell, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))) AS bare,
    CASE WHEN any_value(width) > sum(headers) THEN 'overlong'
         WHEN sum(leading_values) = 0 THEN 'void'
         WHEN count(cell) FILTER (name IN ('home_team', 'away_team')) < 2 THEN 'teamless'
         ELSE 'kept' END AS fate
FROM named
GROUP BY file_id, line_no
