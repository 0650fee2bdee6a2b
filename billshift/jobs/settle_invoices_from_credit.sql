-- Credit after the repairs' refunds, used up by open invoices in order of their due date.
WITH ledger AS (
  SELECT client_id, amount, currency, type, transaction_type_id, status FROM account_transactions
  UNION ALL
  SELECT client_id, amount, currency, type, transaction_type_id, status FROM {refund_partial_payments}
),
credit AS (
  SELECT client_id, lower(currency) AS currency, sum(amount) AS credit FROM ledger
  WHERE status = 'approved' AND type = 'other' AND transaction_type_id = 4 GROUP BY ALL HAVING sum(amount) > 0
),
waiting AS (
  SELECT i.id, i.client_id, i.paid, i.total - i.paid AS owed, c.credit - coalesce(sum(i.total - i.paid) OVER (
           PARTITION BY i.client_id, lower(i.currency) ORDER BY i.date_due, i.id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS available
  FROM {void_invoices} i JOIN credit c ON c.client_id = i.client_id AND c.currency = lower(i.currency)
  WHERE i.status = 'active' AND i.paid < i.total
)
SELECT id AS invoice_id, client_id, CAST(least(available, owed) AS DECIMAL(19,4)) AS applied,
       CAST(paid + least(available, owed) AS DECIMAL(19,4)) AS paid
FROM waiting WHERE available > 0
