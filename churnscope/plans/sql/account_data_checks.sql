-- Rule violations per fixed check over the account tables.
-- DuckDB dialect; tables are views under their own names. Money ratios are
-- computed in integer cents and rounded half away from zero.
SELECT 'subscriptions' AS table_name, 'orphan_customer' AS check_name,
       CAST(COUNT(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM customers)) AS BIGINT) AS violations FROM subscriptions
UNION ALL SELECT 'subscriptions', 'orphan_plan',
       COUNT(*) FILTER (WHERE plan_id NOT IN (SELECT plan_id FROM plans)) FROM subscriptions
UNION ALL SELECT 'subscriptions', 'null_start_date', COUNT(*) FILTER (WHERE start_date IS NULL) FROM subscriptions
UNION ALL SELECT 'subscriptions', 'end_before_start', COUNT(*) FILTER (WHERE end_date < start_date) FROM subscriptions
UNION ALL SELECT 'billing_invoices', 'orphan_customer',
       COUNT(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM customers)) FROM billing_invoices
UNION ALL SELECT 'billing_invoices', 'repeated_invoice_rows', COUNT(*) - COUNT(DISTINCT invoice_id) FROM billing_invoices
UNION ALL SELECT 'billing_invoices', 'negative_total', COUNT(*) FILTER (WHERE total_usd < 0) FROM billing_invoices
UNION ALL SELECT 'support_tickets', 'orphan_customer',
       COUNT(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM customers)) FROM support_tickets
UNION ALL SELECT 'support_tickets', 'null_created_at', COUNT(*) FILTER (WHERE created_at IS NULL) FROM support_tickets
UNION ALL SELECT 'team_members', 'orphan_customer',
       COUNT(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM customers)) FROM team_members
UNION ALL SELECT 'customers', 'email_without_at',
       COUNT(*) FILTER (WHERE contact_email IS NOT NULL AND strpos(contact_email, '@') = 0) FROM customers
UNION ALL SELECT 'customers', 'active_but_churned',
       COUNT(*) FILTER (WHERE is_active AND churned_at IS NOT NULL) FROM customers
