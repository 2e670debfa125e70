-- uses: league_clean
SELECT *,
    coalesce(total_cards - (referee_mean + 2 * referee_std) > 1e-9, false)::INT AS flag_cards_anomaly
FROM (
    SELECT row_id, referee, total_cards,
        count(*) OVER own AS referee_matches,
        avg(total_cards) OVER own AS referee_mean,
        stddev_samp(total_cards) OVER own AS referee_std
    FROM league_clean
    WHERE referee IS NOT NULL AND total_cards IS NOT NULL
    WINDOW own AS (PARTITION BY referee)
)
