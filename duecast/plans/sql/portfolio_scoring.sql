SELECT id, default_payment AS actual, total_risk_score, probability AS default_probability,
       (probability > 0.5)::INT AS prediction,
       CASE WHEN probability < 0.3 THEN 'LOW' WHEN probability < 0.6 THEN 'MEDIUM'
            ELSE 'HIGH' END AS risk_label
FROM {model_scores}
