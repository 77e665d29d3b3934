-- One row per cell of the account book.
FROM (SELECT COLUMNS(*)::DOUBLE FROM bronze_accounts)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
