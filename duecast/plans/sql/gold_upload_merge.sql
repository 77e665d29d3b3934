WITH uploaded AS (SELECT * FROM {bronze_ingest_upload} WHERE id IS NOT NULL),
merged AS (
    SELECT *, 'kept' AS row_action FROM bronze_accounts ANTI JOIN uploaded USING (id)
    UNION ALL
    SELECT *, IF(id IN (SELECT id FROM bronze_accounts), 'updated', 'inserted') FROM uploaded
)
SELECT id, credit_limit, age, credit_utilization, months_delayed, total_risk_score, default_payment,
       row_action
FROM {derived_columns: merged}
