WITH convertible AS MATERIALIZED (
    SELECT * FROM {upload_cells}
    WHERE TRY_CAST(id AS BIGINT) IS NOT NULL
      AND TRY_CAST(coalesce(COLUMNS('sex|education|age|status|default'), '0') AS INT) IS NOT NULL
      AND regexp_full_match(coalesce(COLUMNS('id|sex|education|age|status|default'), '0'),
                            ' *[+-]?[0-9]+ *')
      AND isfinite(TRY_CAST(coalesce(COLUMNS('limit|_amt_'), '0') AS DOUBLE))
      AND regexp_full_match(coalesce(COLUMNS('limit|_amt_'), '0'),
                            ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
)
SELECT id::BIGINT AS id, credit_limit::DOUBLE AS credit_limit,
       COLUMNS('sex|education|age|status')::INT, COLUMNS('_amt_')::DOUBLE,
       default_payment::INT AS default_payment
FROM convertible
