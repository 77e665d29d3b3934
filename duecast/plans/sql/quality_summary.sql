SELECT coalesce(layer, 'Overall') AS layer, count(*)::INT AS total_checks,
       (count(*) FILTER (status = 'PASS'))::INT AS passed,
       (count(*) FILTER (status = 'WARN'))::INT AS warned,
       (count(*) FILTER (status = 'FAIL'))::INT AS failed,
       round(100 * passed / total_checks, grouping(layer)::INT) AS score_pct
FROM {quality_log}
GROUP BY ROLLUP (layer)
