SELECT column_name, count(*) AS total_records, count(*) FILTER (value IS NULL) AS null_count,
       CASE WHEN column_name IN ('credit_limit', 'age') THEN count(*) FILTER (value <= 0)
       END AS non_positive_count
FROM {bronze_values}
GROUP BY column_name
