-- uses: ingest_cup_scoreboards, cup_match_features
SELECT event_id, board_id, season, kickoff, home_team, away_team, home_goals, away_goals, ft_result,
    total_cards
FROM ingest_cup_scoreboards JOIN cup_match_features USING (event_id)
