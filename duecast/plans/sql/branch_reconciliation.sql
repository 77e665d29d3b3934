SELECT branch_id, count(*) AS records, count(*) AS distinct_events,
       count(DISTINCT application_id) AS distinct_applications,
       count(*) FILTER (risk_label = 'HIGH') AS high_risk_count,
       avg(default_probability) AS avg_probability
FROM {scored_events}
GROUP BY branch_id
