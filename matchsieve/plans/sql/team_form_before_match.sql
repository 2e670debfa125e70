-- A streak is the number of earlier entries since the last one that broke it.
-- uses: team_entries
WITH numbered AS (
    SELECT *, row_number() OVER in_turn AS entry_no,
        string_agg(letter, '' ORDER BY step) OVER (in_turn ROWS 4 PRECEDING) AS last5_after
    FROM team_entries
    WINDOW in_turn AS (PARTITION BY team ORDER BY step)
), earlier AS (
    SELECT row_id, step = turn AS at_home,
        count(*) OVER before - coalesce(max(if(letter = 'W', 0, entry_no)) OVER before, 0) AS wins,
        count(*) OVER before - coalesce(max(if(letter = 'L', 0, entry_no)) OVER before, 0) AS losses,
        coalesce(arg_max(last5_after, step) OVER before, '') AS last5,
        coalesce(avg(scored) OVER before, 0) AS scored,
        coalesce(avg(conceded) OVER before, 0) AS conceded
    FROM numbered
    WINDOW before AS (
        PARTITION BY team ORDER BY turn RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT row_id,
    h.wins::INT AS home_win_streak,
    a.losses::INT AS away_loss_streak,
    h.last5 AS home_form_last5,
    a.last5 AS away_form_last5,
    h.scored AS home_avg_goals_scored,
    h.conceded AS home_avg_goals_conceded,
    a.scored AS away_avg_goals_scored,
    a.conceded AS away_avg_goals_conceded
FROM earlier h JOIN earlier a USING (row_id)
WHERE h.at_home AND NOT a.at_home
