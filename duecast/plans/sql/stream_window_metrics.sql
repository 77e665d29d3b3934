SELECT time_bucket(INTERVAL 200 SECONDS, applied_at, TIMESTAMP '1970-01-01') AS window_start,
       count(*) AS records, round(avg(default_probability), 4) AS avg_probability,
       count(*) FILTER (risk_label = 'HIGH') AS high_risk_count,
       count(*) FILTER (risk_label = 'LOW') AS low_risk_count,
       round(avg(IF(risk_label = 'HIGH', 0, 1000))) / 10 AS approval_rate
FROM {scored_events}
WHERE applied_at IS NOT NULL
GROUP BY ALL
