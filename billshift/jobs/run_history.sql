SELECT c.run_id, r.started_at, r.mode, r.keyword, r.exclude_ids, r.server_min, r.server_max, r.days, r.fix_unpaid,
       r.fix_abnormal, c.services_at, c.invoices_at, c.transactions_at, c.audit_at, c.audit_at IS NOT NULL AS has_audit
FROM (
  SELECT run_id,
         min(committed_at) FILTER (WHERE table_name = 'services') AS services_at,
         min(committed_at) FILTER (WHERE table_name = 'invoices') AS invoices_at,
         min(committed_at) FILTER (WHERE table_name = 'account_transactions') AS transactions_at,
         min(committed_at) FILTER (WHERE table_name = 'audit_log') AS audit_at
  FROM run_commits GROUP BY run_id
) c LEFT JOIN runs r ON r.run_id = c.run_id
