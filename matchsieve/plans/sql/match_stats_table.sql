-- uses: accepted_matches
SELECT *
FROM (
    SELECT match_id, home_shots, away_shots, home_shots_on_target, away_shots_on_target,
        home_corners, away_corners, home_fouls, away_fouls,
        home_yellow_cards, away_yellow_cards, home_red_cards, away_red_cards
    FROM accepted_matches
)
WHERE list_count(list_value(*COLUMNS(* EXCLUDE (match_id)))) > 0
