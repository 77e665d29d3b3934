-- The usable rows of the account book with their side of the split.
SELECT bronze_accounts.*, side
FROM bronze_accounts JOIN {ranked_ids} USING (id)
WHERE default_payment IN (0, 1)
