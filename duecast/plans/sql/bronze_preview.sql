SELECT (row_number() OVER (ORDER BY first_ten))::INT AS position, *
FROM (SELECT * FROM bronze_accounts ORDER BY ALL NULLS LAST LIMIT 10) first_ten
