SELECT count(*) AS total_records, count(DISTINCT id) AS unique_customers,
       count(*) FILTER (sex = 1) AS male_count, count(*) FILTER (sex = 2) AS female_count,
       count(*) FILTER (education = 1) AS graduate_count,
       count(*) FILTER (education = 2) AS university_count,
       count(*) FILTER (education = 3) AS high_school_count,
       sum(default_payment)::BIGINT AS total_defaults,
       round(10000 * total_defaults / total_records) / 100 AS default_rate_pct
FROM bronze_accounts
WHERE credit_limit > 0 AND age > 0
