-- The uncleaned row behind each match of the merged history, numbered in the order of its input.
-- uses: downloaded_matches
WITH stacked AS (
    SELECT *, true AS is_stored FROM main.league_matches
    UNION ALL BY NAME
    SELECT COLUMNS(lambda c: c <> 'row_id'), false AS is_stored FROM downloaded_matches
), tidy AS (
    SELECT *,
        list_transform([home_team, away_team, upper(ft_result)],
            lambda t: regexp_replace(t, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS trimmed
    FROM stacked
), candidates AS (
    SELECT *, concat_ws(' ', home_goals, away_goals, trimmed[3]) AS outcome
    FROM tidy
    WHERE home_team IS NOT NULL AND away_team IS NOT NULL
        AND home_goals IS NOT NULL AND away_goals IS NOT NULL AND trimmed[3] IN ('H', 'D', 'A')
    QUALIFY 1 = row_number() OVER (
        PARTITION BY is_stored, match_date, trimmed[1:2]
        ORDER BY row_id, fetched_at DESC, file_id DESC, line_no)
), winners AS (
    SELECT * EXCLUDE (row_id), max(row_id) OVER same_match AS stored_row_id,
        CASE WHEN NOT bool_or(is_stored) OVER same_match THEN 'inserted'
             WHEN min(outcome) OVER same_match <> max(outcome) OVER same_match THEN 'updated'
             ELSE 'unchanged' END AS merge_action
    FROM candidates
    WINDOW same_match AS (PARTITION BY match_date, trimmed[1:2])
    QUALIFY is_stored = (merge_action = 'unchanged')
)
SELECT * EXCLUDE (trimmed, outcome, is_stored),
    row_number() OVER (ORDER BY stored_row_id NULLS LAST, file_id, line_no) AS row_id
FROM winners
