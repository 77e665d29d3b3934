SELECT *
FROM {outcomes}
JOIN (SELECT id, max(COLUMNS('^(age|credit_limit|sex)$'))
      FROM bronze_accounts GROUP BY id) USING (id)
