-- The matches of the newest usable download of each league and season, for the last five seasons.
-- uses: downloaded_matches
SELECT *
FROM downloaded_matches
WHERE is_newest AND season IN ('2020-2021', '2021-2022', '2022-2023', '2023-2024', '2024-2025')
