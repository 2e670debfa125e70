-- uses: ensemble_scores
SELECT alert_level, bin_no, 2 * bin_no::DOUBLE AS bin_low, 2 * bin_no::DOUBLE + 2 AS bin_high,
    count(*) AS matches
FROM (SELECT alert_level, least(floor(integrity_score / 2), 49)::INT AS bin_no FROM ensemble_scores)
GROUP BY alert_level, bin_no
