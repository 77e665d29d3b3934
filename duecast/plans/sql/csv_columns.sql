-- Where each file has its bronze columns, which are numbered from 0 (id) to 24 (the label).
SELECT file_name, n, min(place) AS place
FROM (SELECT *,
             CASE WHEN cell IN ('ID', '_c0') THEN 0
                  WHEN regexp_full_match(cell, 'X([1-9]|1[0-9]|2[0-4])') THEN cell[2:]::INT
                  WHEN cell = 'PAY_0' THEN 6
                  WHEN regexp_full_match(cell, 'PAY_[2-6]') THEN 5 + cell[-1]::INT
                  WHEN regexp_full_match(cell, 'BILL_AMT[1-6]') THEN 11 + cell[-1]::INT
                  WHEN regexp_full_match(cell, 'PAY_AMT[1-6]') THEN 17 + cell[-1]::INT
                  WHEN cell = 'Y' THEN 24
                  WHEN cell IN ('default.payment.next.month', 'default payment next month') THEN 24
                  ELSE list_position(['LIMIT_BAL', 'SEX', 'EDUCATION', 'MARRIAGE', 'AGE'], cell)
             END AS n
      FROM {csv_fields}
      WHERE line_no = 1)
WHERE n IS NOT NULL
GROUP BY file_name, n
