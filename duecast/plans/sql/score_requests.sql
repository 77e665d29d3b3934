WITH applications AS (
    FROM (SELECT request_id, position, field, number
          FROM {request_fields}
          JOIN {validate_requests} USING (request_id)
          WHERE status = 'accepted')
    PIVOT (max(number) FOR field IN (
        credit_limit, sex, education, marriage, age,
        pay_status_1, pay_status_2, pay_status_3, pay_status_4, pay_status_5, pay_status_6,
        bill_amt_1, bill_amt_2, bill_amt_3, bill_amt_4, bill_amt_5, bill_amt_6,
        pay_amt_1, pay_amt_2, pay_amt_3, pay_amt_4, pay_amt_5, pay_amt_6))
)
SELECT request_id, position, round(probability, 4) AS default_probability,
       CASE WHEN probability < 0.3 THEN 'LOW' WHEN probability < 0.6 THEN 'MEDIUM'
            ELSE 'HIGH' END AS risk_label,
       total_risk_score AS risk_score,
       [('Recent payment delay', pay_status_1),
        ('Credit utilization', round(credit_utilization::DECIMAL(38, 13), 2)),
        ('Months with delays', months_delayed),
        ('Total risk score', total_risk_score),
        ('Payment ratio', round(payment_ratio::DECIMAL(38, 13), 2))
       ]::STRUCT(factor TEXT, value DOUBLE)[] AS top_risk_factors
FROM {model_scores: applications}
