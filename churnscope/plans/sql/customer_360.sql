-- One profile row per account.
-- DuckDB dialect; tables are views under their own names. Money ratios are
-- computed in integer cents and rounded half away from zero.
WITH latest AS (
    SELECT customer_id, subscription_id, plan_id, start_date, status
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY customer_id
            ORDER BY start_date DESC NULLS FIRST, subscription_id DESC) AS rn
        FROM subscriptions
    ) WHERE rn = 1
),
paid AS (
    SELECT customer_id, COUNT(*) AS paid_invoices, SUM(total_usd) AS paid_total
    FROM (SELECT DISTINCT invoice_id, customer_id, total_usd
          FROM billing_invoices WHERE status = 'paid')
    GROUP BY customer_id
),
tk AS (SELECT customer_id, COUNT(*) AS n FROM support_tickets GROUP BY customer_id),
tm AS (SELECT customer_id, COUNT(*) AS n FROM team_members GROUP BY customer_id),
us AS (SELECT customer_id, SUM(sessions) AS n FROM engagement GROUP BY customer_id)
SELECT c.customer_id, p.plan_tier,
       CAST(COALESCE(paid.paid_total, 0) AS DECIMAL(18,2)) AS paid_total_usd,
       CAST(COALESCE(tk.n, 0) AS BIGINT) AS tickets,
       CAST(COALESCE(tm.n, 0) AS BIGINT) AS team_members,
       CAST(COALESCE(us.n, 0) AS BIGINT) AS usage_sessions,
       c.churned_at IS NOT NULL AS churned
FROM customers c
LEFT JOIN latest l ON l.customer_id = c.customer_id
LEFT JOIN plans p ON p.plan_id = l.plan_id
LEFT JOIN paid ON paid.customer_id = c.customer_id
LEFT JOIN tk ON tk.customer_id = c.customer_id
LEFT JOIN tm ON tm.customer_id = c.customer_id
LEFT JOIN us ON us.customer_id = c.customer_id
