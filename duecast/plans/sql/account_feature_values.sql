-- One row per usable account row and feature.
WITH sided AS {sided_accounts}
FROM (SELECT side, features.* FROM {model_inputs: sided})
UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE side)))
