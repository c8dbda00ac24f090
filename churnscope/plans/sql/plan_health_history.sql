-- Plan health at the start of every month, by pairing subscriptions with tickets. DuckDB dialect.
WITH days AS (
    SELECT d::DATE AS report_date, (d - INTERVAL 6 MONTH)::DATE AS low
    FROM (SELECT unnest(generate_series(TIMESTAMP '2021-01-01', TIMESTAMP '2026-10-01', INTERVAL 1 MONTH)) AS d)
),
active AS (
    SELECT report_date, low, s.* FROM days JOIN subscriptions s
    ON s.start_date <= report_date AND (s.end_date IS NULL OR s.end_date >= low)
),
paired AS (
    SELECT a.report_date, a.plan_id, a.customer_id, CAST(a.mrr_usd * 100 AS HUGEINT) AS cents, t.ticket_id
    FROM active a LEFT JOIN support_tickets t ON t.customer_id = a.customer_id
     AND t.created_at::TIMESTAMP >= a.low AND t.created_at::TIMESTAMP <= a.report_date
),
totals AS (
    SELECT report_date, plan_id, COUNT(DISTINCT customer_id) AS customers, SUM(cents) AS cents, COUNT(cents) AS priced,
           COUNT(ticket_id) AS tickets
    FROM paired GROUP BY report_date, plan_id
)
SELECT report_date, plan_id, plan_name, plan_tier, customers AS active_customers,
    CAST(CASE WHEN priced > 0 THEN sign(cents) * ((2 * abs(cents) + priced) // (2 * priced)) / 100.0 END AS DECIMAL(18,2)) AS avg_mrr_usd,
    CAST(((200 * tickets + 6 * customers) // (12 * customers)) / 100.0 AS DECIMAL(18,2)) AS ticket_rate_per_customer_per_month
FROM totals JOIN plans USING (plan_id)
