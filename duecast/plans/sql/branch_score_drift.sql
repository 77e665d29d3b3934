WITH training AS (SELECT * FROM {sided_accounts} WHERE side = 'train'),
samples AS (
    SELECT 'score' AS subject, branch_id AS sample, default_probability AS value
    FROM {scored_events} WHERE branch_id IS NOT NULL
    UNION ALL
    SELECT 'score', NULL, probability FROM {model_scores: training}
)
SELECT sample AS branch_id, records, mean AS avg_probability, psi,
       replace(status, 'DRIFT', 'ALERT') AS status
FROM {stability_index: samples}
WHERE records > 50
