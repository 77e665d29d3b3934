SELECT min(credit_limit) AS min_credit, max(credit_limit) AS max_credit,
       round(avg(credit_limit), 2) AS avg_credit,
       min(age) AS min_age, max(age) AS max_age, round(avg(age), 1) AS avg_age,
       sum(default_payment)::BIGINT AS total_defaults, count(*) AS total_records,
       round(10000 * total_defaults / total_records) / 100 AS default_rate_pct
FROM bronze_accounts
