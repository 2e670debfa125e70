-- One row per processed league match and flag.
-- uses: league_processed, flag_names
SELECT row_id, flag_no, flag_name, raised
FROM (
    UNPIVOT (SELECT row_id, COLUMNS('^flag_') FROM league_processed)
    ON COLUMNS('^flag_') INTO NAME flag_name VALUE raised
) JOIN flag_names USING (flag_name)
