WITH scores AS (SELECT *, 'all' AS segment FROM {outcomes})
SELECT model_name, records, tp AS true_positives, tn AS true_negatives, fp AS false_positives,
       fn AS false_negatives, default_rate, auc, accuracy, precision, recall, f1_score
FROM {performance: scores}
