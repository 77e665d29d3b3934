WITH cells AS (SELECT 'upload' AS file_name, * FROM {upload_cells})
SELECT * EXCLUDE file_name FROM {lenient_numbers: cells}
