SELECT request_id, received_at, status, count(position) AS scored,
       count(*) FILTER (risk_label = 'HIGH') AS high_risk_count,
       max(default_probability) AS max_probability
FROM scoring_requests
JOIN {validate_requests} USING (request_id)
LEFT JOIN {score_requests} USING (request_id)
GROUP BY ALL
