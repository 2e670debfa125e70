-- uses: cup_match_features, home_possession_series as binned_values, equal_width_bins
WITH counts AS (
    SELECT 'total_goals' AS metric, 11 AS n, total_goals AS x FROM cup_match_features
    UNION ALL
    SELECT 'total_cards', 14, total_cards FROM cup_match_features
)
SELECT metric, bin_no::INT AS bin_no, bin_no::DOUBLE AS bin_low, bin_no::DOUBLE + 1 AS bin_high,
    count(*) FILTER (x = bin_no OR (x = n AND bin_no = n - 1)) AS matches
FROM (SELECT *, unnest(range(n)) AS bin_no FROM counts)
GROUP BY metric, bin_no
UNION ALL
SELECT * FROM equal_width_bins
