WITH monthly AS (
    SELECT *, date_trunc('month', scored_at)::DATE AS segment
    FROM prediction_log WHERE probability IS NOT NULL
),
known AS (SELECT * FROM monthly WHERE actual IN (0, 1)),
samples AS (
    SELECT model_name AS subject, segment AS sample, probability AS value FROM monthly
    UNION ALL
    SELECT model_name, NULL, probability FROM monthly
    QUALIFY segment = min(segment) OVER (PARTITION BY model_name)
)
SELECT subject AS model_name, sample AS score_month, drift.records,
       coalesce(judged.records, 0) AS labelled, drift.mean AS avg_probability, psi,
       default_rate, auc, accuracy, precision, recall, f1_score
FROM {stability_index: samples} drift
LEFT JOIN {performance: known} judged ON subject = model_name AND sample = segment
