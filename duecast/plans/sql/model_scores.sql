-- Any table with the account fields, its derived columns and the deployed model's `probability`.
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, * FROM {model_inputs}
),
feature_values AS MATERIALIZED (
    FROM (SELECT row_no, features.* FROM numbered)
    UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE row_no)))
),
visits AS (
    SELECT row_no, unnest((SELECT list(node_id) FROM model_nodes WHERE depth = 0)) AS node_id
    FROM numbered
    UNION ALL
    SELECT row_no, IF(value < threshold, yes_id, no_id)
    FROM visits JOIN model_nodes USING (node_id) JOIN feature_values USING (row_no, feature)
)
SELECT *
FROM numbered
JOIN (SELECT row_no, 1 / (1 + exp(-sum(leaf_value))) AS probability
      FROM visits JOIN model_nodes USING (node_id)
      GROUP BY row_no) USING (row_no)
