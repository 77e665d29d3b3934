SELECT model_name, count(*)::INT AS group_count,
       min(predicted_default_rate) AS min_rate, max(predicted_default_rate) AS max_rate,
       IF(max_rate = 0, 1, round(1000 * min(basis_points) / max(basis_points)) / 1000)
           AS impact_ratio,
       IF(10 * min(basis_points) >= 8 * max(basis_points), 'PASS', 'WARNING') AS status
FROM (SELECT *, round(10000 * predicted_default_rate) AS basis_points FROM {fairness_by_gender})
GROUP BY model_name
HAVING group_count >= 2
