-- Every header cell of the files that are wide enough, with the column it stands for.
-- uses: csv_lines
SELECT file_id, cell_no, source_header,
    coalesce(target_column,
        replace(replace(replace(lower(source_header), ' ', '_'), '>', 'over'), '<', 'under')) AS name,
    target_column IS NOT NULL AS aliased
FROM (
    SELECT file_id, generate_subscripts(cells, 1) AS cell_no,
        regexp_replace(unnest(cells), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS source_header
    FROM csv_lines
    WHERE is_header AND len(cells) >= 5
) LEFT JOIN header_aliases USING (source_header)
