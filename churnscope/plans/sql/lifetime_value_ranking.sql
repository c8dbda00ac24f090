-- Lifetime paid revenue ranked within the tier of the latest subscription.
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
base AS (
    SELECT c.customer_id, c.company_name, p.plan_tier,
           CAST(COALESCE(paid.paid_total, 0) * 100 AS HUGEINT) AS ltv_cents
    FROM customers c
    JOIN latest l ON l.customer_id = c.customer_id
    JOIN plans p ON p.plan_id = l.plan_id
    LEFT JOIN paid ON paid.customer_id = c.customer_id
),
ts AS (SELECT plan_tier, SUM(ltv_cents) AS s, COUNT(*) AS n FROM base GROUP BY plan_tier)
SELECT b.customer_id, b.company_name, b.plan_tier,
       CAST(CAST(b.ltv_cents AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS total_ltv_usd,
       CAST(RANK() OVER (PARTITION BY b.plan_tier ORDER BY b.ltv_cents DESC) AS INTEGER) AS rank_in_tier,
       CAST(CAST(sign(ts.s) * sign(ts.n) * ((2 * abs(CAST(ts.s AS HUGEINT)) + abs(CAST(ts.n AS HUGEINT))) // NULLIF(2 * abs(CAST(ts.n AS HUGEINT)), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS tier_avg_ltv_usd,
       CAST(CAST(sign((b.ltv_cents * ts.n - ts.s) * 10000) * sign(ts.s) * ((2 * abs(CAST((b.ltv_cents * ts.n - ts.s) * 10000 AS HUGEINT)) + abs(CAST(ts.s AS HUGEINT))) // NULLIF(2 * abs(CAST(ts.s AS HUGEINT)), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS pct_diff_from_tier_avg
FROM base b JOIN ts ON ts.plan_tier = b.plan_tier
