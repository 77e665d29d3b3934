SELECT id, stratum, (1 + (place - 1) % 5)::INT AS cv_fold,
       IF(side = 'train', 1 + (place - 1) % 3, NULL)::INT AS tuning_fold
FROM {ranked_ids}
