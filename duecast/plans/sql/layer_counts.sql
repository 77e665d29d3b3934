WITH sizes (chain, step, layer, total_records, unique_ids) AS (
    SELECT 'daily', 0, 'bronze', count(*), count(DISTINCT id) FROM bronze_accounts
    UNION ALL SELECT 'daily', 1, 'silver', count(*), count(DISTINCT id) FROM {silver_transform}
    UNION ALL SELECT 'daily', 2, 'gold', count(*), count(DISTINCT id) FROM {gold_features}
    UNION ALL SELECT 'warehouse', 0, 'bronze', count(*), count(DISTINCT id) FROM bronze_accounts
    UNION ALL SELECT 'warehouse', 1, 'silver', count(*), count(DISTINCT id) FROM {warehouse_silver}
    UNION ALL SELECT 'warehouse', 2, 'gold', count(*), count(DISTINCT id) FROM {warehouse_gold}
    UNION ALL SELECT 'warehouse', 3, 'scores', count(*), count(DISTINCT id) FROM {risk_scorecard}
)
SELECT * EXCLUDE step,
       lag(total_records) OVER (PARTITION BY chain ORDER BY step) - total_records AS rows_lost,
       rows_lost = 0 AS consistent
FROM sizes
