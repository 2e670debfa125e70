-- The matches that the monthly run trains on, with their flags and labels.
-- uses: retraining_downloads as league_matches, league_processed, rule_labels
SELECT file_id, line_no, coalesce(league_name, league_code) AS league_name, home_team, total_flags, label
FROM league_processed JOIN rule_labels USING (row_id) LEFT JOIN leagues USING (league_code)
