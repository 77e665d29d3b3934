WITH classes AS (
    SELECT model_name, IF(class = 1, 'Default', 'No Default') AS report_row,
           coalesce(avg((actual = class)::INT) FILTER (predicted = class), 0) AS precision,
           coalesce(avg((predicted = class)::INT) FILTER (actual = class), 0) AS recall,
           coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1_score,
           count(*) FILTER (actual = class) AS support
    FROM (SELECT *, (probability > 0.5)::INT AS predicted, unnest([0, 1]) AS class FROM {outcomes})
    GROUP BY model_name, class
)
SELECT * FROM classes
UNION ALL
SELECT model_name, 'macro avg', avg(precision), avg(recall), avg(f1_score), sum(support)::BIGINT
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted avg', weighted_avg(precision, support), weighted_avg(recall, support),
       weighted_avg(f1_score, support), sum(support)::BIGINT
FROM classes GROUP BY model_name
