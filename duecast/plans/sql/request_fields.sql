-- One row per application and account field, with its number and whether it is acceptable.
SELECT request_id, position, field, number,
       coalesce(CASE field WHEN 'credit_limit' THEN number > 0
                           WHEN 'age' THEN number IN range(18, 101)
                           WHEN 'sex' THEN number IN (1, 2)
                           WHEN 'education' THEN number IN (1, 2, 3, 4)
                           WHEN 'marriage' THEN number IN (1, 2, 3)
                           ELSE field LIKE '%amt%' OR number % 1 = 0
                END AND isfinite(number), false) AS acceptable
FROM (SELECT *,
             IF(json_exists(object, field), json_extract_string(object, field), '0') AS cell,
             IF(regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'),
                TRY_CAST(cell AS DOUBLE), NULL) AS number
      FROM (SELECT *, unnest(['credit_limit', 'sex', 'education', 'marriage', 'age']
                             || flatten([['pay_status_' || m, 'bill_amt_' || m, 'pay_amt_' || m]
                                         FOR m IN range(1, 7)])) AS field
            FROM (SELECT request_id, generate_subscripts(objects, 1)::INT AS position,
                         unnest(objects) AS object
                  FROM {request_objects})))
