-- The logged scores whose outcome is known.
SELECT * FROM prediction_log WHERE probability IS NOT NULL AND actual IN (0, 1)
