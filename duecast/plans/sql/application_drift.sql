WITH samples AS (
    SELECT feature AS subject, 'applications' AS sample, value FROM {application_feature_values}
    UNION ALL
    SELECT feature, NULL, value FROM {account_feature_values} WHERE side = 'train'
)
SELECT * FROM {drift_table: samples}
