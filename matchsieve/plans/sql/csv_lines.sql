-- The numbered lines of all downloads that are not blank, split into unquoted cells.
SELECT file_id, line_no, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
    list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda c: CASE WHEN c LIKE '"%"' THEN replace(c[2:-2], '""', '"') ELSE c END) AS cells
FROM (
    SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no
    FROM (
        SELECT file_id,
            regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') AS lines
        FROM league_files
    )
)
WHERE regexp_matches(line, '[^\s\v\x85\pZ]')
