-- Subscriptions overlapping 2026-04-01 .. 2026-10-01.
-- DuckDB dialect; tables are views under their own names. Money ratios are
-- computed in integer cents and rounded half away from zero.
SELECT subscription_id, customer_id, plan_id, start_date, end_date
FROM subscriptions
WHERE start_date <= DATE '2026-10-01' AND (end_date IS NULL OR end_date >= DATE '2026-04-01')
