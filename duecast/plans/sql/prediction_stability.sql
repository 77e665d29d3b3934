WITH samples AS (
    SELECT model_name AS subject, probability AS value,
           CASE WHEN row_number() OVER (PARTITION BY model_name ORDER BY scored_at, prediction_id)
                     > count(*) OVER (PARTITION BY model_name) // 2 THEN 'later' END AS sample
    FROM prediction_log
    WHERE probability IS NOT NULL
)
SELECT subject AS model_name, baseline_records AS period_1_records, records AS period_2_records,
       round(baseline_mean::DECIMAL(14, 12), 4)::DOUBLE AS period_1_mean,
       round(mean::DECIMAL(14, 12), 4)::DOUBLE AS period_2_mean,
       psi, replace(status, 'DRIFT', 'ALERT') AS status
FROM {stability_index: samples}
