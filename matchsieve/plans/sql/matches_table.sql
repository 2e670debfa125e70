-- uses: accepted_matches
SELECT match_id, season, match_date,
    CASE WHEN regexp_full_match(kickoff_time, '[0-9]{2}:[0-5][0-9]') AND kickoff_time < '24'
        THEN kickoff_time END AS kickoff_time,
    home_team, away_team, home_goals, away_goals, ht_home_goals, ht_away_goals, ft_result,
    CASE WHEN at_break IN ('H', 'D', 'A') THEN at_break END AS ht_result,
    referee
FROM (
    SELECT *, upper(regexp_replace(ht_result, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS at_break
    FROM accepted_matches
)
