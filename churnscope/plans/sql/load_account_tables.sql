-- Rows read, distinct keys written and duplicates dropped per account table.
-- DuckDB dialect; tables are views under their own names. Money ratios are
-- computed in integer cents and rounded half away from zero.
SELECT 'plans' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_read, CAST(COUNT(DISTINCT plan_id) AS BIGINT) AS rows_written, CAST(COUNT(*) - COUNT(DISTINCT plan_id) AS BIGINT) AS duplicates_dropped FROM plans
UNION ALL
SELECT 'customers' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_read, CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS rows_written, CAST(COUNT(*) - COUNT(DISTINCT customer_id) AS BIGINT) AS duplicates_dropped FROM customers
UNION ALL
SELECT 'subscriptions' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_read, CAST(COUNT(DISTINCT subscription_id) AS BIGINT) AS rows_written, CAST(COUNT(*) - COUNT(DISTINCT subscription_id) AS BIGINT) AS duplicates_dropped FROM subscriptions
UNION ALL
SELECT 'billing_invoices' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_read, CAST(COUNT(DISTINCT invoice_id) AS BIGINT) AS rows_written, CAST(COUNT(*) - COUNT(DISTINCT invoice_id) AS BIGINT) AS duplicates_dropped FROM billing_invoices
UNION ALL
SELECT 'support_tickets' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_read, CAST(COUNT(DISTINCT ticket_id) AS BIGINT) AS rows_written, CAST(COUNT(*) - COUNT(DISTINCT ticket_id) AS BIGINT) AS duplicates_dropped FROM support_tickets
UNION ALL
SELECT 'team_members' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_read, CAST(COUNT(DISTINCT member_id) AS BIGINT) AS rows_written, CAST(COUNT(*) - COUNT(DISTINCT member_id) AS BIGINT) AS duplicates_dropped FROM team_members
