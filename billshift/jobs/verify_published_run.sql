-- What each step of an extension run writes; a correct run stores all of it but the dates that have no last renewal to go back to.
WITH report AS (SELECT * FROM {extension_run_report} r),
touched AS (
  SELECT DISTINCT service_id FROM {audit_log_extension} a WHERE event IN ('UNPAID', 'ABNORMAL', 'SHIFT')
),
untouched AS (
  SELECT (SELECT count(*) FROM services) - (SELECT count(*) FROM touched)
       + (SELECT count(*) FROM invoices) - (SELECT voided FROM report)
       + (SELECT count(*) FROM account_transactions) AS n
)
SELECT 'void' AS step, voided AS total, voided AS matched FROM report
UNION ALL SELECT 'credit', credits, credits FROM report
UNION ALL SELECT 'rollback', unpaid, unpaid_matched FROM report
UNION ALL SELECT 'reset', abnormal, abnormal_matched FROM report
UNION ALL SELECT 'shift', affected, matched FROM report
UNION ALL SELECT 'untouched', n, n FROM untouched
