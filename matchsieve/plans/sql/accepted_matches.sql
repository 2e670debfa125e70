-- The clean league matches that meet the constraints of the matches table.
-- uses: league_clean
SELECT row_id AS match_id, *
FROM league_clean
WHERE match_date IS NOT NULL AND length(season) <= 20
    AND greatest(length(home_team), length(away_team), length(referee)) <= 100
