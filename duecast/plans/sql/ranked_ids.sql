SELECT *,
       row_number() OVER (PARTITION BY stratum ORDER BY md5('42:' || id), id) AS place,
       IF(place <= ceil(count(*) OVER (PARTITION BY stratum) / 5), 'test', 'train') AS side
FROM (SELECT id, max(default_payment) AS stratum, count(*) AS usable_rows
      FROM bronze_accounts
      WHERE id IS NOT NULL AND default_payment IN (0, 1)
      GROUP BY id)
