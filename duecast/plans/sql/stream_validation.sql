SELECT event_id, application_id, offending = '' AS is_valid, offending AS invalid_fields,
       (18 - list_count(list_value(*COLUMNS('_[1-6]$'))))::INT AS defaulted_fields
FROM (SELECT *, concat_ws(',', IF(age BETWEEN 18 AND 100, NULL, 'age'),
                               IF(credit_limit > 0, NULL, 'credit_limit'),
                               IF(education IN (1, 2, 3, 4), NULL, 'education'),
                               IF(marriage IN (1, 2, 3), NULL, 'marriage'),
                               IF(sex IN (1, 2), NULL, 'sex')) AS offending
      FROM application_events)
