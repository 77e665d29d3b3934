SELECT IF(weighted_risk_score >= 70, '70+',
          printf('%d0-%d9', weighted_risk_score // 10, weighted_risk_score // 10)) AS score_range,
       count(*) AS customers,
       round(1000 * sum(default_payment) / count(*)) / 10 AS default_rate_pct
FROM {risk_scorecard}
GROUP BY ALL
