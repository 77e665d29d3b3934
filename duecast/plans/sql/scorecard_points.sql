-- Gold rows with their points on the scorecard.
SELECT *,
       CASE WHEN pay_status_1 >= 2 THEN 50 WHEN pay_status_1 = 1 THEN 30
            WHEN pay_status_1 = 0 THEN 15 ELSE 0 END
     + CASE WHEN months_delayed >= 4 THEN 20 WHEN months_delayed >= 2 THEN 12
            WHEN months_delayed >= 1 THEN 6 ELSE 0 END
     + 5 * len(list_filter([0.4, 0.6, 0.8], lambda bound:
                           round(credit_utilization::DECIMAL(38, 13), 4) > bound))::INT
     + CASE WHEN max_delay_months >= 3 THEN 10 WHEN max_delay_months = 2 THEN 6
            WHEN max_delay_months = 1 THEN 3 ELSE 0 END
     + CASE WHEN age < 25 THEN 5 WHEN age < 30 THEN 3 ELSE 0 END AS weighted_risk_score
FROM $source
