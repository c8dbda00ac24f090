-- Accounts with each subscription and its plan tier.
-- DuckDB dialect; tables are views under their own names. Money ratios are
-- computed in integer cents and rounded half away from zero.
WITH x AS (
    SELECT c.customer_id, c.company_name, c.is_active, c.churned_at, p.plan_tier, s.start_date, s.end_date
    FROM customers c
    JOIN subscriptions s ON s.customer_id = c.customer_id
    JOIN plans p ON p.plan_id = s.plan_id
)
SELECT * FROM x
