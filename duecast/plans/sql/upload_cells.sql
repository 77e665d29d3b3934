-- The upload's text cells under their bronze names.
SELECT _c0 AS id, x1 AS credit_limit, x2 AS sex, x3 AS education, x4 AS marriage, x5 AS age,
       x6 AS pay_status_1, x7 AS pay_status_2, x8 AS pay_status_3,
       x9 AS pay_status_4, x10 AS pay_status_5, x11 AS pay_status_6,
       x12 AS bill_amt_1, x13 AS bill_amt_2, x14 AS bill_amt_3,
       x15 AS bill_amt_4, x16 AS bill_amt_5, x17 AS bill_amt_6,
       x18 AS pay_amt_1, x19 AS pay_amt_2, x20 AS pay_amt_3,
       x21 AS pay_amt_4, x22 AS pay_amt_5, x23 AS pay_amt_6,
       y AS default_payment
FROM upload_rows
WHERE _c0 IS DISTINCT FROM 'ID'
