-- One row per event and feature.
FROM (SELECT applied_at, features.* FROM {model_inputs: application_events})
UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE applied_at)))
