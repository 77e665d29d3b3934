-- Counted checks as rows of the quality log, without its free-text details.
SELECT layer, check_name, checked::BIGINT AS records_checked, passed::BIGINT AS records_passed,
       records_checked - records_passed AS records_failed,
       IF(checked = 0, 0, round(10000 * passed / checked) / 100) AS pass_rate,
       CASE WHEN passed = checked THEN 'PASS'
            WHEN passed / checked > 0.95 THEN 'WARN' ELSE 'FAIL' END AS status
FROM $source
