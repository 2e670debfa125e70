-- uses: team_entries
SELECT * EXCLUDE (history),
    (length(history) - length(rtrim(history, 'W')))::INT AS win_streak,
    (length(history) - length(rtrim(history, 'L')))::INT AS loss_streak,
    right(history, 5) AS last5_results
FROM (
    SELECT team, count(*) AS matches_played,
        count(*) FILTER (letter = 'W') AS wins,
        count(*) FILTER (letter = 'D') AS draws,
        count(*) FILTER (letter = 'L') AS losses,
        sum(scored)::BIGINT AS goals_scored,
        sum(conceded)::BIGINT AS goals_conceded,
        string_agg(letter, '' ORDER BY step) AS history
    FROM team_entries
    GROUP BY team
)
