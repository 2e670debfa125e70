-- uses: ingest_cup_scoreboards, cup_match_features
SELECT facet, facet_value, count(*) AS matches,
    100 * count(*) / (SELECT count(*) FROM ingest_cup_scoreboards) AS pct
FROM (
    SELECT 'ft_result' AS facet, ft_result AS facet_value FROM ingest_cup_scoreboards
    UNION ALL
    SELECT 'ht_result_changed', ht_result_changed::VARCHAR FROM cup_match_features
)
GROUP BY facet, facet_value
