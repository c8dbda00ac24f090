-- Plan health with the join fan-out of tickets onto subscriptions.
-- DuckDB dialect; tables are views under their own names. Money ratios are
-- computed in integer cents and rounded half away from zero.
WITH q AS (
    SELECT s.subscription_id, s.customer_id, s.plan_id, s.mrr_usd
    FROM subscriptions s JOIN plans p ON p.plan_id = s.plan_id
    WHERE s.start_date <= DATE '2026-10-01'
      AND (s.end_date IS NULL OR s.end_date >= DATE '2026-04-01')
),
pairs AS (
    SELECT q.customer_id, q.plan_id, q.mrr_usd, t.ticket_id
    FROM q LEFT JOIN support_tickets t
      ON t.customer_id = q.customer_id AND t.created_at >= TIMESTAMPTZ '2026-04-01 00:00:00+00'
),
agg AS (
    SELECT plan_id, COUNT(DISTINCT customer_id) AS active_customers,
           CAST(SUM(mrr_usd * 100) AS HUGEINT) AS mrr_cents, COUNT(mrr_usd) AS n_mrr,
           COUNT(ticket_id) AS tickets
    FROM pairs GROUP BY plan_id
)
SELECT p.plan_name, p.plan_tier, CAST(active_customers AS BIGINT) AS active_customers,
       CAST(CAST(sign(mrr_cents) * sign(n_mrr) * ((2 * abs(CAST(mrr_cents AS HUGEINT)) + abs(CAST(n_mrr AS HUGEINT))) // NULLIF(2 * abs(CAST(n_mrr AS HUGEINT)), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS avg_mrr_usd,
       CAST(CAST(sign(tickets * 100) * sign(active_customers * 6) * ((2 * abs(CAST(tickets * 100 AS HUGEINT)) + abs(CAST(active_customers * 6 AS HUGEINT))) // NULLIF(2 * abs(CAST(active_customers * 6 AS HUGEINT)), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS ticket_rate_per_customer_per_month
FROM agg JOIN plans p ON p.plan_id = agg.plan_id
