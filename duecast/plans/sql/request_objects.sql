-- Each request with the JSON objects of its applications; null if it is malformed.
SELECT * REPLACE (IF(list_bool_or([json_type(object) IS DISTINCT FROM 'OBJECT'
                                   FOR object IN objects]),
                     NULL, objects) AS objects)
FROM (SELECT request_id, received_at, endpoint,
             CASE WHEN body IS NULL OR NOT json_valid(body) THEN NULL
                  WHEN endpoint = '/predict' THEN [body::JSON]
                  WHEN endpoint <> '/predict_batch' THEN NULL
                  WHEN json_type(body, '$.applications') = 'ARRAY'
                      THEN json_extract(body, '$.applications[*]')
             END AS objects
      FROM scoring_requests)
