SELECT side, count(*) AS records, sum(default_payment)::BIGINT AS defaults,
       records - defaults AS non_defaults, defaults / records AS default_rate,
       non_defaults / nullif(defaults, 0) AS positive_weight
FROM {sided_accounts}
GROUP BY side
