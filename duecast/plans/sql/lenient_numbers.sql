-- `file_name` and the bronze columns of a table of text cells; unreadable ones become null.
WITH numbers AS (
    SELECT file_name,
           CASE WHEN regexp_full_match(COLUMNS(* EXCLUDE file_name),
                                       ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                 AND isfinite(TRY_CAST(COLUMNS(* EXCLUDE file_name) AS DOUBLE))
                THEN TRY_CAST(COLUMNS(* EXCLUDE file_name) AS DOUBLE) END
    FROM $source
)
SELECT file_name,
       TRY_CAST(CASE WHEN id % 1 = 0 THEN id END AS BIGINT) AS id,
       credit_limit,
       TRY_CAST(CASE WHEN COLUMNS('^(sex|education|marriage|age|pay_status)') % 1 = 0
                     THEN COLUMNS('^(sex|education|marriage|age|pay_status)') END AS INT),
       COLUMNS('_amt_'),
       TRY_CAST(CASE WHEN default_payment % 1 = 0 THEN default_payment END AS INT)
           AS default_payment
FROM numbers
