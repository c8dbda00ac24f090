-- Every account's months with tier, usage, tickets, payments and churn. DuckDB dialect.
WITH months AS (
    SELECT customer_id, churned_at, date_trunc('month', churned_at) AS churn_month,
           unnest(generate_series(date_trunc('month', created_at)::TIMESTAMP,
                                  LEAST(COALESCE(date_trunc('month', churned_at)::TIMESTAMP, TIMESTAMP '2026-09-01'), TIMESTAMP '2026-09-01'),
                                  INTERVAL 1 MONTH)) AS m
    FROM customers
),
paid AS (SELECT DISTINCT ON (invoice_id) * FROM billing_invoices WHERE status = 'paid')
SELECT customer_id, strftime(m, '%Y-%m') AS month,
    (SELECT arg_max(p.plan_tier, (s.start_date, s.subscription_id)) FILTER (s.subscription_id IS NOT NULL)
     FROM (SELECT * FROM subscriptions s WHERE s.customer_id = months.customer_id AND s.start_date < m + INTERVAL 1 MONTH
           ORDER BY s.start_date DESC, s.subscription_id DESC LIMIT 1) s LEFT JOIN plans p USING (plan_id)) AS plan_tier,
    COALESCE((SELECT SUM(sessions) FROM engagement e WHERE e.customer_id = months.customer_id
              AND date_trunc('month', e.date) = m), 0)::BIGINT AS sessions,
    (SELECT COUNT(*) FROM support_tickets t WHERE t.customer_id = months.customer_id
     AND date_trunc('month', t.created_at)::TIMESTAMP = m) AS tickets,
    COALESCE((SELECT SUM(total_usd) FROM paid i WHERE i.customer_id = months.customer_id
              AND date_trunc('month', i.issued_at)::TIMESTAMP = m), 0)::DECIMAL(18,2) AS paid_usd,
    COALESCE(churn_month::TIMESTAMP = m, false) AS churned
FROM months
