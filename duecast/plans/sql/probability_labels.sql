SELECT model_name,
       ['LOW', 'MEDIUM', 'HIGH'][1 + (probability >= 0.3)::INT + (probability >= 0.6)::INT]
           AS service_label,
       IF(probability = 0, 'NONE',
          ['LOW', 'MEDIUM', 'HIGH'][1 + (probability > 0.3)::INT + (probability > 0.6)::INT])
           AS stream_label,
       count(*) AS records, count(*) FILTER (actual = 1) AS defaults
FROM prediction_log
WHERE probability IS NOT NULL
GROUP BY ALL
