WITH scores AS (
    SELECT *, CASE WHEN age <= 30 THEN 'Young (<30)' WHEN age <= 40 THEN 'Adult (30-40)'
                   WHEN age <= 50 THEN 'Middle (40-50)' ELSE 'Senior (50+)' END AS segment
    FROM {outcomes_with_traits}
    WHERE age BETWEEN 1 AND 100
)
SELECT model_name, segment, records, default_rate, auc, accuracy
FROM {performance: scores}
WHERE records > 50
