-- uses: league_features
SELECT row_id, avg_odds_home, avg_odds_draw, avg_odds_away,
    implied_prob_home, implied_prob_draw, implied_prob_away, overround,
    norm_prob_home, norm_prob_draw, norm_prob_away, expected_result, result_surprise
FROM league_features
