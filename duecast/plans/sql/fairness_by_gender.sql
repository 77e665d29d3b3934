WITH scores AS (
    SELECT *, CASE sex WHEN 1 THEN 'male' WHEN 2 THEN 'female' ELSE 'unknown' END AS segment
    FROM {outcomes_with_traits}
)
SELECT model_name, segment AS gender, records, default_rate AS actual_default_rate,
       predicted_default_rate, round(mean::DECIMAL(14, 12), 4)::DOUBLE AS avg_risk_probability, auc
FROM {performance: scores}
WHERE records > 50
