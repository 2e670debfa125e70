-- The matches of each league's newest usable download of the current season.
-- uses: downloaded_matches
SELECT * FROM downloaded_matches WHERE is_newest AND season = '2024-2025'
