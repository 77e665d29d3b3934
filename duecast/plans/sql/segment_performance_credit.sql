WITH scores AS (
    SELECT *, CASE WHEN credit_limit <= 50000 THEN 'Low' WHEN credit_limit <= 150000 THEN 'Medium'
                   WHEN credit_limit <= 300000 THEN 'High' ELSE 'Very High' END AS segment
    FROM {outcomes_with_traits}
    WHERE credit_limit > 0
)
SELECT model_name, segment, records, default_rate, auc, accuracy
FROM {performance: scores}
WHERE records > 50
