-- uses: league_processed
SELECT *, greatest(by_flags, by_movement, by_goals) AS label
FROM (
    SELECT row_id,
        (total_flags >= 3)::INT AS by_flags,
        coalesce(odds_movement_abs_max > (
            SELECT quantile_cont(odds_movement_abs_max, 0.95) FROM league_processed), false)::INT
            AS by_movement,
        coalesce(abs(total_goals - avg(total_goals) OVER ()) > 2.5 * stddev_samp(total_goals) OVER (),
            false)::INT AS by_goals
    FROM league_processed
)
