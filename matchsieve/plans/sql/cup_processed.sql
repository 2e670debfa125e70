-- The clean cup matches with form and flags. Each side's history is looked up match by match.
-- uses: ingest_cup_scoreboards, cup_match_features
WITH matches AS (
    SELECT *, row_number() OVER (ORDER BY kickoff NULLS LAST, board_id, event_no) AS turn
    FROM (
        SELECT *
        FROM (
            SELECT * REPLACE (
                regexp_replace(home_team, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS home_team,
                regexp_replace(away_team, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS away_team)
            FROM ingest_cup_scoreboards JOIN cup_match_features USING (event_id)
        )
        WHERE home_team IS NOT NULL AND away_team IS NOT NULL
        QUALIFY 1 = row_number() OVER (
            PARTITION BY kickoff, home_team, away_team ORDER BY board_id, event_no)
    )
), entries AS (
    SELECT turn, unnest([0, 1]) AS side, unnest([home_team, away_team]) AS team,
        unnest([home_goals, away_goals]) AS goals,
        unnest([translate(ft_result, 'HA', 'WL'), translate(ft_result, 'HA', 'LW')]) AS letter
    FROM matches
), form AS (
    SELECT now.turn, now.side, coalesce(avg(past.goals), 0) AS usual_goals,
        coalesce(string_agg(past.letter, '' ORDER BY past.turn, past.side), '') AS history
    FROM entries now LEFT JOIN entries past ON past.team = now.team AND past.turn < now.turn
    GROUP BY now.turn, now.side
), flagged AS (
    SELECT m.*,
        (length(h.history) - length(rtrim(h.history, 'W')))::INT AS home_win_streak,
        (length(a.history) - length(rtrim(a.history, 'L')))::INT AS away_loss_streak,
        right(h.history, 5) AS home_form_last5,
        right(a.history, 5) AS away_form_last5,
        (h.history LIKE '%WWWWW' AND ft_result = 'A')::INT AS flag_streak_break,
        (home_goals > 4 * h.usual_goals)::INT AS flag_goals_anomaly_home,
        (away_goals > 4 * a.usual_goals)::INT AS flag_goals_anomaly_away,
        ht_result_changed AS flag_ht_result_changed,
        coalesce(total_cards > avg(total_cards) OVER () + 2 * stddev_samp(total_cards) OVER (),
            false)::INT AS flag_cards_anomaly
    FROM matches m
    JOIN form h ON h.turn = m.turn AND h.side = 0
    JOIN form a ON a.turn = m.turn AND a.side = 1
)
SELECT *,
    flag_streak_break + flag_goals_anomaly_home + flag_goals_anomaly_away + flag_ht_result_changed
        + flag_cards_anomaly AS total_flags
FROM flagged
