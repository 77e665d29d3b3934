SELECT comparison, sum(status = 'STABLE')::INT AS stable_features,
       sum(status = 'MONITOR')::INT AS monitor_features,
       sum(status = 'DRIFT')::INT AS drift_features,
       CASE WHEN drift_features > 0 THEN 'RETRAIN' WHEN monitor_features > 2 THEN 'WATCH'
            ELSE 'OK' END AS recommendation,
       coalesce(string_agg(feature, ',' ORDER BY psi_rank) FILTER (status = 'DRIFT'), '') AS drifted
FROM (SELECT 'holdout' AS comparison, * FROM {feature_drift_log}
      UNION ALL
      SELECT 'applications', * FROM {application_drift})
GROUP BY comparison
