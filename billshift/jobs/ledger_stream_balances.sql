-- Approved ledger totals per client and currency.
SELECT client_id, currency, count(*) AS entries, CAST(sum(amount) AS DECIMAL(38,4)) AS amount, max(date_added) AS last_added
FROM account_transactions WHERE status = 'approved' GROUP BY client_id, currency
