SELECT count(*) AS total_records, count(DISTINCT id) AS unique_ids, 45 AS total_columns,
       round(avg(credit_limit), 2) AS avg_credit_limit, round(avg(age), 1) AS avg_age,
       round(avg(credit_utilization), 3) AS avg_utilization,
       round(avg(total_risk_score), 2) AS avg_risk_score,
       min(total_risk_score) AS min_risk_score, max(total_risk_score) AS max_risk_score,
       min(months_delayed) AS min_months_delayed, max(months_delayed) AS max_months_delayed,
       min(max_delay_months) AS min_max_delay, max(max_delay_months) AS max_max_delay,
       round(avg(10000 * default_payment)) / 100 AS default_rate_pct
FROM {gold_features}
