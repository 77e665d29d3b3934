WITH cells AS {account_feature_values},
fitted AS (
    SELECT feature, avg(value) AS train_mean,
           IF(count(DISTINCT value) = 1, 1, stddev_pop(value)) AS train_scale
    FROM cells WHERE side = 'train' GROUP BY feature
)
SELECT feature, train_mean, train_scale, avg(scaled) AS test_scaled_mean,
       min(scaled) AS test_scaled_min, max(scaled) AS test_scaled_max
FROM (SELECT *, (value - train_mean) / train_scale AS scaled
      FROM cells JOIN fitted USING (feature) WHERE side = 'test')
GROUP BY ALL
