SELECT batch_id, count(*) AS records,
       min(event_id) AS first_event_id, max(event_id) AS last_event_id,
       round(avg(default_probability), 4) AS avg_probability,
       count(*) FILTER (risk_label = 'HIGH') AS high_risk_count,
       count(*) FILTER (risk_label = 'LOW') AS low_risk_count,
       (100 - high_risk_count)::DOUBLE AS approval_rate
FROM (SELECT *, (row_number() OVER (ORDER BY event_id) + 99) // 100 AS batch_id
      FROM {scored_events})
GROUP BY batch_id
HAVING records = 100
