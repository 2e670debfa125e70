-- The matches that the weekly run scores, with their flags.
-- uses: weekly_downloads as league_matches, league_processed
SELECT file_id, line_no, coalesce(league_name, league_code) AS league_name,
    match_date, home_team, away_team, total_flags
FROM league_processed LEFT JOIN leagues USING (league_code)
