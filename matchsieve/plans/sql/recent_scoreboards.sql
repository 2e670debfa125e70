-- The boards of the last five seasons.
SELECT *
FROM main.cup_scoreboards
WHERE season IN ('2020-2021', '2021-2022', '2022-2023', '2023-2024', '2024-2025')
