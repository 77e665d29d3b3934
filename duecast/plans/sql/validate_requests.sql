SELECT request_id,
       CASE WHEN objects IS NULL THEN 'malformed' WHEN offending IS NOT NULL THEN 'invalid'
            WHEN len(objects) > 1000 THEN 'too_large' ELSE 'accepted' END AS status,
       len(objects)::INT AS application_count, coalesce(offending, '') AS invalid_fields
FROM {request_objects}
LEFT JOIN (SELECT request_id, string_agg(DISTINCT field, ',' ORDER BY field) AS offending
           FROM {request_fields} WHERE NOT acceptable GROUP BY request_id) USING (request_id)
