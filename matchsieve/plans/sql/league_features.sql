-- Every league row that names both teams, uncleaned, with its price and match features.
WITH priced AS (
    SELECT *,
        list_avg(list_filter([b365_home, bw_home, iw_home, ps_home, wh_home, vc_home, ps_close_home,
            max_home, avg_home, bb_max_home, bb_avg_home], lambda p: isfinite(p))) AS avg_odds_home,
        list_avg(list_filter([b365_draw, bw_draw, iw_draw, ps_draw, wh_draw, vc_draw, ps_close_draw,
            max_draw, avg_draw, bb_max_draw, bb_avg_draw], lambda p: isfinite(p))) AS avg_odds_draw,
        list_avg(list_filter([b365_away, bw_away, iw_away, ps_away, wh_away, vc_away, ps_close_away,
            max_away, avg_away, bb_max_away, bb_avg_away], lambda p: isfinite(p))) AS avg_odds_away,
        CASE WHEN isfinite(ps_home) AND isfinite(ps_close_home) AND ps_home <> 0
            THEN (ps_close_home - ps_home) / ps_home END AS odds_movement_home,
        CASE WHEN isfinite(ps_draw) AND isfinite(ps_close_draw) AND ps_draw <> 0
            THEN (ps_close_draw - ps_draw) / ps_draw END AS odds_movement_draw,
        CASE WHEN isfinite(ps_away) AND isfinite(ps_close_away) AND ps_away <> 0
            THEN (ps_close_away - ps_away) / ps_away END AS odds_movement_away
    FROM league_matches
    WHERE home_team IS NOT NULL AND away_team IS NOT NULL
), implied AS (
    SELECT *,
        1 / nullif(avg_odds_home, 0) AS implied_prob_home,
        1 / nullif(avg_odds_draw, 0) AS implied_prob_draw,
        1 / nullif(avg_odds_away, 0) AS implied_prob_away,
        implied_prob_home + implied_prob_draw + implied_prob_away AS book
    FROM priced
), normalised AS (
    SELECT *,
        book - 1 AS overround,
        implied_prob_home / nullif(book, 0) AS norm_prob_home,
        implied_prob_draw / nullif(book, 0) AS norm_prob_draw,
        implied_prob_away / nullif(book, 0) AS norm_prob_away,
        greatest(norm_prob_home, norm_prob_draw, norm_prob_away) AS best
    FROM implied
)
SELECT *,
    CASE WHEN norm_prob_home >= best - 1e-12 THEN 'H'
         WHEN norm_prob_draw >= best - 1e-12 THEN 'D'
         WHEN norm_prob_away >= best - 1e-12 THEN 'A' END AS expected_result,
    CASE WHEN ft_result = expected_result THEN 0 ELSE 1 END AS result_surprise,
    greatest(abs(odds_movement_home), abs(odds_movement_draw), abs(odds_movement_away))
        AS odds_movement_abs_max,
    home_goals::BIGINT + away_goals AS total_goals,
    home_goals::BIGINT - away_goals AS goal_difference,
    ht_home_goals::BIGINT + ht_away_goals AS ht_total_goals,
    home_goals::BIGINT - ht_home_goals AS second_half_home_goals,
    away_goals::BIGINT - ht_away_goals AS second_half_away_goals,
    CASE WHEN ht_result <> ft_result THEN 1 ELSE 0 END AS ht_result_changed,
    home_shots::BIGINT + away_shots AS total_shots,
    home_shots_on_target / CASE home_shots WHEN 0 THEN 1 ELSE home_shots END AS shot_accuracy_home,
    away_shots_on_target / CASE away_shots WHEN 0 THEN 1 ELSE away_shots END AS shot_accuracy_away,
    home_fouls::BIGINT + away_fouls AS total_fouls,
    home_yellow_cards::BIGINT + away_yellow_cards + home_red_cards + away_red_cards AS total_cards,
    home_corners::BIGINT + away_corners AS total_corners
FROM normalised
