-- From rows of `subject`, `sample` and `value`: the index of each sample against the subject's
-- baseline, which is the sample whose name is null.
WITH sorted AS (
    SELECT subject, list(value ORDER BY value) AS ordered, count(*) AS n,
           avg(value) AS baseline_mean
    FROM $source WHERE sample IS NULL GROUP BY subject
),
edges AS (
    SELECT DISTINCT subject, lower + (coalesce(upper, lower) - lower) * fraction AS edge
    FROM (SELECT subject, ordered[1 + k * (n - 1) // 10] AS lower,
                 ordered[2 + k * (n - 1) // 10] AS upper, k * (n - 1) % 10 / 10 AS fraction
          FROM (SELECT *, unnest(range(11)) AS k FROM sorted))
),
bins AS (
    SELECT subject, edge AS low, lead(edge) OVER (PARTITION BY subject ORDER BY edge) AS high,
           max(edge) OVER (PARTITION BY subject) AS top
    FROM edges
),
shares AS (
    SELECT subject, sample, low, high, count(*) AS records, avg(value) AS mean,
           (count(*) FILTER (value >= low AND (value < high OR value = high AND high = top))
               + 0.001) / count(*) AS share
    FROM $source JOIN bins USING (subject)
    GROUP BY ALL
)
SELECT subject, now.sample, now.records, now.mean, n AS baseline_records, baseline_mean,
       round(sum(IF(now.high IS NULL, 0, (now.share - base.share) * ln(now.share / base.share))), 4)
           AS psi,
       CASE WHEN psi < 0.10 THEN 'STABLE' WHEN psi < 0.25 THEN 'MONITOR' ELSE 'DRIFT' END AS status
FROM shares now JOIN shares base USING (subject, low) JOIN sorted USING (subject)
WHERE now.sample IS NOT NULL AND base.sample IS NULL
GROUP BY 1, 2, 3, 4, 5, 6
