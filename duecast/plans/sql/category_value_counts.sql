SELECT column_name, category, count(*) AS records
FROM (SELECT gender, education_level, marital_status, age_group,
             default_payment::TEXT AS default_payment
      FROM {gold_features})
UNPIVOT (category FOR column_name IN (COLUMNS(*)))
GROUP BY ALL
