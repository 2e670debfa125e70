-- uses: league_processed
WITH filled AS (
    SELECT row_id, coalesce(odds_movement_abs_max, 0) AS odds_movement_abs_max, result_surprise,
        ht_result_changed, total_goals, coalesce(total_cards, 0) AS total_cards, COLUMNS('^flag_')
    FROM league_processed
)
SELECT row_id,
    coalesce((COLUMNS(* EXCLUDE (row_id)) - avg(COLUMNS(* EXCLUDE (row_id))) OVER ())
        / nullif(stddev_pop(COLUMNS(* EXCLUDE (row_id))) OVER (), 0), 0)
FROM filled
