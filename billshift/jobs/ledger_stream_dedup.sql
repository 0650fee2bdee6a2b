-- Ledger rows without repeated gateway callbacks.
SELECT * EXCLUDE (rk) FROM (
  SELECT *, row_number() OVER (PARTITION BY gateway_ref ORDER BY id) AS rk FROM account_transactions WHERE gateway_ref IS NOT NULL
) WHERE rk = 1
UNION ALL
SELECT * FROM account_transactions WHERE gateway_ref IS NULL
