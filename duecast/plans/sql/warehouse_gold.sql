SELECT * EXCLUDE (all_bills, all_payments)
         REPLACE (IF(all_bills, total_bill_amt, NULL) AS total_bill_amt,
                  IF(all_payments, total_pay_amt, NULL) AS total_pay_amt,
                  IF(all_bills, avg_bill_amount, NULL) AS avg_bill_amount,
                  IF(all_payments, avg_payment_amount, NULL) AS avg_payment_amount,
                  round(credit_utilization::DECIMAL(38, 13), 4)::DOUBLE AS credit_utilization,
                  round(payment_ratio::DECIMAL(38, 13), 4)::DOUBLE AS payment_ratio)
         RENAME (education_level AS education)
FROM (SELECT *,
             list_count(list_value(*COLUMNS('^bill_amt_'))) = 6 AS all_bills,
             list_count(list_value(*COLUMNS('^pay_amt_'))) = 6 AS all_payments
      FROM {gold_features})
WHERE credit_limit > 0 AND age > 0
