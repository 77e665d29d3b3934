WITH judged AS (
    SELECT * FROM {model_scores} WHERE credit_limit > 0 AND age > 0 AND default_payment IN (0, 1)
),
scores AS (
    SELECT 'deployed_model' AS model_name, 'all' AS segment, default_payment AS actual, probability
    FROM judged
    UNION ALL
    -- On this scale, 40 points and more lie above one half.
    SELECT 'scorecard', 'all', default_payment, weighted_risk_score / 79
    FROM {scorecard_points: judged}
)
SELECT model_name AS scorer, records, tp + fp AS predicted_defaults, tp AS true_positives,
       auc, accuracy, precision, recall
FROM {performance: scores}
