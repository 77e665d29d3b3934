WITH samples AS (
    SELECT feature AS subject, nullif(side, 'train') AS sample, value FROM {account_feature_values}
)
SELECT * RENAME (current_mean AS test_mean) FROM {drift_table: samples}
