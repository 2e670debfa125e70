-- uses: league_clean, rule_labels
WITH pairs AS (
    UNPIVOT (
        SELECT label AS truth, rf_proba AS rf, lr_proba AS lr
        FROM model_outputs o
        JOIN league_clean m ON o.match_date IS NOT DISTINCT FROM m.match_date
            AND o.home_team = m.home_team AND o.away_team = m.away_team
        JOIN rule_labels USING (row_id)
        WHERE isfinite(rf_proba) AND isfinite(lr_proba)
    ) ON rf, lr INTO NAME model_name VALUE probability
), judged AS (
    SELECT *, (probability > 0.5)::INT AS said,
        sum(1 - truth) OVER (PARTITION BY model_name ORDER BY probability)
            - sum(1 - truth) OVER (PARTITION BY model_name, probability) / 2 AS zeros_beaten
    FROM pairs
)
SELECT model_name, label,
    count(*) FILTER (truth = label) AS support,
    coalesce(avg((truth = label)::INT) FILTER (said = label), 0) AS class_precision,
    coalesce(avg((said = label)::INT) FILTER (truth = label), 0) AS class_recall,
    coalesce(2 * class_precision * class_recall / nullif(class_precision + class_recall, 0), 0)
        AS class_f1,
    coalesce(sum(truth * zeros_beaten) / nullif(sum(truth) * sum(1 - truth), 0), 0) AS auc
FROM (VALUES ('rf', 0), ('rf', 1), ('lr', 0), ('lr', 1)) AS classes(model_name, label)
LEFT JOIN judged USING (model_name)
GROUP BY model_name, label
