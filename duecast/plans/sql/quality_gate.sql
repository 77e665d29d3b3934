WITH log AS {quality_log},
logs AS (
    SELECT 'default' AS row_window, * FROM log
    UNION ALL
    SELECT 'open', * FROM log
    WHERE check_name <> 'record_count_range' OR NOT EXISTS (FROM bronze_accounts)
)
SELECT row_window, IF(bool_or(critical), 'BLOCKED', 'PASSED') AS gate,
       sum(critical)::INT AS critical_failures,
       coalesce(string_agg(name, ',' ORDER BY name) FILTER (critical), '') AS failed_checks,
       sum(status = 'FAIL' AND NOT critical)::INT AS other_failures,
       sum(status = 'WARN')::INT AS warnings
FROM (SELECT *, layer || ':' || check_name AS name,
             status = 'FAIL' AND regexp_matches(check_name, 'record_count|binary_target|schema')
                 AS critical
      FROM logs)
GROUP BY row_window
