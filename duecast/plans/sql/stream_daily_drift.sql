WITH samples AS (
    SELECT feature AS subject, applied_at::DATE AS sample, value
    FROM {application_feature_values} WHERE applied_at IS NOT NULL
    UNION ALL
    SELECT feature, NULL, value FROM {account_feature_values} WHERE side = 'train'
)
SELECT sample AS applied_day, subject AS feature, records, psi, status
FROM {stability_index: samples}
