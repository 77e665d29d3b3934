SELECT event_id, application_id, applied_at, branch_id, credit_limit, age, total_risk_score,
       probability AS default_probability, (probability > 0.5)::INT AS prediction,
       CASE WHEN probability > 0.6 THEN 'HIGH' WHEN probability > 0.3 THEN 'MEDIUM'
            WHEN probability > 0 THEN 'LOW' END AS risk_label
FROM {model_scores: application_events}
