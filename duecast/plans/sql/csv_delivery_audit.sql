WITH found AS {csv_columns},
counts AS (
    SELECT f.file_name, count(b.file_name) AS records, count(DISTINCT id) AS unique_ids,
           count(*) FILTER (default_payment IN (0, 1)) AS binary_labels,
           (SELECT count(*)::INT FROM found WHERE file_name = f.file_name) AS columns_present
    FROM (SELECT DISTINCT file_name FROM csv_lines) f
    LEFT JOIN {bronze_ingest_csv} b ON b.file_name = f.file_name
    GROUP BY f.file_name
)
SELECT *,
       CASE columns_present WHEN 25 THEN 'PASS'
                            WHEN 24 THEN 'WARN' ELSE 'FAIL' END AS schema_status,
       CASE WHEN unique_ids = records THEN 'PASS'
            WHEN unique_ids / records > 0.95 THEN 'WARN' ELSE 'FAIL' END AS duplicate_status,
       CASE WHEN binary_labels = records THEN 'PASS'
            WHEN binary_labels / records > 0.95 THEN 'WARN' ELSE 'FAIL' END AS target_status,
       IF(schema_status = 'FAIL' OR target_status = 'FAIL', 'BLOCKED', 'PASSED') AS gate
FROM counts
