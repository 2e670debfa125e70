-- The values behind the histogram of home possession.
-- uses: cup_team_statistics
SELECT 'home_possession' AS series, 20 AS n, home_possession AS x FROM cup_team_statistics
