-- uses: league_clean
WITH moments AS (
    SELECT count(*) AS matches, nullif(avg(d ** 2), 0) AS m2, avg(d ** 3) AS m3, avg(d ** 4) AS m4
    FROM (SELECT total_goals - avg(total_goals) OVER () AS d FROM league_clean)
)
SELECT matches, m3 / m2 ** 1.5 AS goals_skewness, m4 / m2 ** 2 - 3 AS excess_kurtosis,
    matches / 6 * (goals_skewness ** 2 + excess_kurtosis ** 2 / 4) AS jb_statistic,
    CASE WHEN exp(-jb_statistic / 2) < 1e-12 THEN 0 ELSE exp(-jb_statistic / 2) END AS p_value,
    p_value > 0.05 AS is_normal
FROM moments
