SELECT request_id,
       coalesce(list(struct_pack(default_probability, risk_label, risk_score) ORDER BY position)
                FILTER (position IS NOT NULL), []) AS predictions,
       count(position)::INT AS total_processed,
       round(avg(round(10000 * default_probability))) / 10000 AS avg_default_probability
FROM scoring_requests
JOIN {validate_requests} USING (request_id)
LEFT JOIN {score_requests} USING (request_id)
WHERE endpoint = '/predict_batch' AND status = 'accepted'
GROUP BY request_id
