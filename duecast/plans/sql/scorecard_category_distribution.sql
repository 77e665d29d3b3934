SELECT risk_category,
       list_position(['LOW RISK', 'MEDIUM RISK', 'HIGH RISK'], risk_category) AS category_order,
       count(*) AS customers, sum(default_payment)::BIGINT AS actual_defaults,
       round(1000 * actual_defaults / customers) / 10 AS actual_default_rate_pct,
       round(1000 * customers / sum(customers) OVER ()) / 10 AS pct_of_portfolio
FROM {risk_scorecard}
GROUP BY risk_category
