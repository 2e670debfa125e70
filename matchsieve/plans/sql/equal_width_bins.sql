-- The histogram of each series of `binned_values` (series, n, x), in n bins over its own range.
WITH ranges AS (
    SELECT series, n,
        min(x) - (min(x) = max(x))::INT / 2 AS lo, max(x) + (min(x) = max(x))::INT / 2 AS hi
    FROM binned_values
    WHERE x IS NOT NULL
    GROUP BY series, n
), counted AS (
    SELECT series, least(floor((x - lo) / (hi - lo) * n + 1e-9), n - 1) AS bin_no, count(*) AS held
    FROM binned_values JOIN ranges USING (series, n)
    WHERE x IS NOT NULL
    GROUP BY ALL
)
SELECT series, bin_no::INT AS bin_no, lo + bin_no * (hi - lo) / n AS bin_low,
    lo + (bin_no + 1) * (hi - lo) / n AS bin_high, coalesce(held, 0) AS matches
FROM (SELECT *, unnest(range(n)) AS bin_no FROM ranges) LEFT JOIN counted USING (series, bin_no)
