-- uses: csv_rows, league_file_audit
SELECT file_id, league_code, season, line_no, reason
FROM (
    SELECT file_id, line_no, fate AS reason FROM csv_rows WHERE fate <> 'kept'
    UNION ALL
    SELECT file_id, NULL, status FROM league_file_audit WHERE status <> 'ok'
) JOIN league_files USING (file_id)
