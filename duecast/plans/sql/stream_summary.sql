SELECT count(*) AS total_applications, count(*) // 100 AS total_batches,
       round(avg(default_probability), 4) AS avg_probability,
       round(avg(IF(risk_label = 'HIGH', 0, 1000))) / 10 AS approval_rate,
       count(*) FILTER (risk_label = 'HIGH') AS high_risk_count,
       count(*) FILTER (risk_label = 'MEDIUM') AS medium_risk_count,
       count(*) FILTER (risk_label = 'LOW') AS low_risk_count
FROM {scored_events}
