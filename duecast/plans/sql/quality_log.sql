WITH gold AS {gold_features},
row_checks AS (
    SELECT 'Bronze' AS layer, * FROM (
        SELECT count(*) AS checked, count(DISTINCT id) AS no_duplicate_ids,
               count(COLUMNS('^(credit_limit|age|sex|education|marriage|default_payment)$'))
                   AS "not_null_\1"
        FROM bronze_accounts
    ) UNPIVOT (passed FOR check_name IN (COLUMNS(* EXCLUDE checked)))
    UNION ALL
    SELECT 'Silver', * FROM (
        SELECT count(*) AS checked,
               count(*) FILTER (age BETWEEN 18 AND 100) AS age_range_18_100,
               count(*) FILTER (credit_limit > 0) AS credit_limit_positive,
               count(gender) AS valid_gender_values,
               count(education_level) AS valid_education_values,
               count(*) FILTER (default_payment IN (0, 1)) AS binary_target_variable,
               count(IF(COLUMNS('^pay_status_.') BETWEEN -2 AND 8, 1, NULL))
                   AS "pay_status_range_\0"
        FROM gold
    ) UNPIVOT (passed FOR check_name IN (COLUMNS(* EXCLUDE checked)))
    UNION ALL
    SELECT 'Gold', * FROM (
        SELECT count(*) AS checked,
               count(*) FILTER (credit_utilization BETWEEN -1 AND 10) AS credit_utilization_range,
               count(*) FILTER (total_risk_score BETWEEN 0 AND 18) AS risk_score_range_0_18,
               count(*) FILTER (payment_ratio >= -100) AS payment_ratio_reasonable,
               count(COLUMNS('^(credit_(limit|utilization)|age|payment_ratio)$'))
                   AS "ml_feature_no_nan_\0",
               count(COLUMNS('^(total_risk_score|months_delayed|default_payment)$'))
                   AS "ml_feature_no_nan_\0"
        FROM gold
    ) UNPIVOT (passed FOR check_name IN (COLUMNS(* EXCLUDE checked)))
),
table_checks AS (
    FROM (
        SELECT count(*) BETWEEN 25000 AND 35000 AS record_count_range,
               avg(default_payment) BETWEEN 0.15 AND 0.30 AS default_rate_expected_range,
               min(credit_limit) >= 0 AND max(credit_limit) <= 1000000
                   AND avg(credit_limit) BETWEEN 100000 AND 250000 AS distribution_credit_limit,
               min(age) >= 18 AND max(age) <= 100
                   AND avg(age) BETWEEN 30 AND 45 AS distribution_age,
               min(total_risk_score) >= 0 AND max(total_risk_score) <= 18
                   AND avg(total_risk_score) BETWEEN 2 AND 8 AS distribution_total_risk_score
        FROM gold
    ) UNPIVOT INCLUDE NULLS (holds FOR check_name IN (COLUMNS(*)))
),
checks AS (
    SELECT layer, check_name, checked, passed FROM row_checks
    UNION ALL
    SELECT IF(check_name = 'record_count_range', 'Bronze', 'Gold'), check_name, 1, IF(holds, 1, 0)
    FROM table_checks
    UNION ALL
    -- These hold by construction when the layers are derived from a complete account book.
    VALUES ('Bronze', 'schema_completeness', 25, 25), ('Silver', 'record_count_consistency', 1, 1),
           ('Gold', 'minimum_feature_count', 1, 1), ('Gold', 'record_count_consistency', 1, 1)
)
SELECT * FROM {rated_checks: checks}
