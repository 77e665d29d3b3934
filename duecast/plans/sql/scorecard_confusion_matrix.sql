SELECT CASE [default_payment, predicted_default]
            WHEN [1, 1] THEN 'True Positive (Correctly predicted default)'
            WHEN [0, 0] THEN 'True Negative (Correctly predicted no default)'
            WHEN [0, 1] THEN 'False Positive (Wrongly predicted default)'
            WHEN [1, 0] THEN 'False Negative (Missed default)' END AS prediction_result,
       count(*) AS records, round(1000 * records / sum(records) OVER ()) / 10 AS percentage
FROM {risk_scorecard}
GROUP BY prediction_result
