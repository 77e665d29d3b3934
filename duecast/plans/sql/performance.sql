-- Figures per `model_name` and `segment`. The AUC comes from the mid-ranks of the defaults.
WITH counts AS (
    SELECT model_name, segment, count(*) AS records, sum(actual)::BIGINT AS defaults,
           count(*) FILTER (actual = 1 AND probability > 0.5) AS tp,
           count(*) FILTER (actual = 0 AND probability <= 0.5) AS tn,
           count(*) FILTER (actual = 0 AND probability > 0.5) AS fp,
           count(*) FILTER (actual = 1 AND probability <= 0.5) AS fn,
           avg(probability) AS mean, sum(actual * mid_rank) AS rank_sum
    FROM (SELECT *, (rank() OVER ranking + count(*) OVER ranking) / 2 AS mid_rank
          FROM $source
          WINDOW ranking AS (PARTITION BY model_name, segment ORDER BY probability))
    GROUP BY ALL
)
SELECT *,
       round(10000 * defaults / records) / 10000 AS default_rate,
       round(10000 * (tp + fp) / records) / 10000 AS predicted_default_rate,
       round(10000 * (rank_sum - defaults * (defaults + 1) / 2)
             / nullif(defaults * (records - defaults), 0)) / 10000 AS auc,
       round(10000 * (tp + tn) / records) / 10000 AS accuracy,
       round(10000 * tp / greatest(tp + fp, 1)) / 10000 AS precision,
       round(10000 * tp / greatest(tp + fn, 1)) / 10000 AS recall,
       round(20000 * tp / greatest(2 * tp + fp + fn, 1)) / 10000 AS f1_score
FROM counts
