WITH gated AS (
    SELECT accounts.*, gate = 'PASSED' AS is_loaded
    FROM {bronze_ingest_csv} accounts JOIN {csv_delivery_audit} USING (file_name)
)
SELECT file_name, id, credit_limit, default_payment, 'loaded' AS outcome, total_risk_score,
       probability AS default_probability,
       CASE WHEN probability < 0.3 THEN 'LOW' WHEN probability < 0.6 THEN 'MEDIUM'
            ELSE 'HIGH' END AS risk_label
FROM {model_scores: gated}
WHERE is_loaded
UNION ALL
SELECT file_name, id, credit_limit, default_payment, 'quarantined', NULL, NULL, NULL
FROM gated
WHERE NOT is_loaded
