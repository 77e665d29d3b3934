WITH line_cells AS (
    SELECT file_name,
           max(cell) FILTER (n = 0) AS id, max(cell) FILTER (n = 1) AS credit_limit,
           max(cell) FILTER (n = 2) AS sex, max(cell) FILTER (n = 3) AS education,
           max(cell) FILTER (n = 4) AS marriage, max(cell) FILTER (n = 5) AS age,
           max(cell) FILTER (n = 6) AS pay_status_1, max(cell) FILTER (n = 7) AS pay_status_2,
           max(cell) FILTER (n = 8) AS pay_status_3, max(cell) FILTER (n = 9) AS pay_status_4,
           max(cell) FILTER (n = 10) AS pay_status_5, max(cell) FILTER (n = 11) AS pay_status_6,
           max(cell) FILTER (n = 12) AS bill_amt_1, max(cell) FILTER (n = 13) AS bill_amt_2,
           max(cell) FILTER (n = 14) AS bill_amt_3, max(cell) FILTER (n = 15) AS bill_amt_4,
           max(cell) FILTER (n = 16) AS bill_amt_5, max(cell) FILTER (n = 17) AS bill_amt_6,
           max(cell) FILTER (n = 18) AS pay_amt_1, max(cell) FILTER (n = 19) AS pay_amt_2,
           max(cell) FILTER (n = 20) AS pay_amt_3, max(cell) FILTER (n = 21) AS pay_amt_4,
           max(cell) FILTER (n = 22) AS pay_amt_5, max(cell) FILTER (n = 23) AS pay_amt_6,
           max(cell) FILTER (n = 24) AS default_payment
    FROM {csv_fields} LEFT JOIN {csv_columns} USING (file_name, place)
    WHERE line_no > 1
    GROUP BY file_name, line_no
    HAVING id IS NULL OR id NOT IN ('ID', '_c0')
)
SELECT * FROM {lenient_numbers: line_cells}
