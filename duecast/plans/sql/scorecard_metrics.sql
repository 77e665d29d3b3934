SELECT round(10000 * (true_positives + true_negatives) / nullif(n, 0)) / 100 AS accuracy_pct,
       round(10000 * true_positives / nullif(predicted, 0)) / 100 AS precision_pct,
       round(10000 * true_positives / nullif(defaults, 0)) / 100 AS recall_pct,
       COLUMNS('^(true|false)_')
FROM (SELECT count(*) AS n,
             count(*) FILTER (predicted_default = 1) AS predicted,
             count(*) FILTER (default_payment = 1) AS defaults,
             count(*) FILTER (default_payment = 1 AND predicted_default = 1) AS true_positives,
             count(*) FILTER (default_payment = 0 AND predicted_default = 0) AS true_negatives,
             count(*) FILTER (default_payment = 0 AND predicted_default = 1) AS false_positives,
             count(*) FILTER (default_payment = 1 AND predicted_default = 0) AS false_negatives
      FROM {risk_scorecard})
