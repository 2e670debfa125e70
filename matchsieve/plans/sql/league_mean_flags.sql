-- uses: league_processed
SELECT *, row_number() OVER (ORDER BY mean_flags DESC, league_name)::INT AS place
FROM (
    SELECT coalesce(league_name, league_code) AS league_name, count(*) AS matches,
        sum(total_flags) / count(*) AS mean_flags
    FROM league_processed LEFT JOIN leagues USING (league_code)
    GROUP BY 1
)
