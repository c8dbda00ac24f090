-- Usage totals and score per customer over the merged rows, fan-out included.
-- DuckDB dialect; tables are views under their own names. Money ratios are
-- computed in integer cents and rounded half away from zero.
WITH x AS (
    SELECT c.customer_id, c.company_name, c.is_active, c.churned_at, p.plan_tier, s.start_date, s.end_date
    FROM customers c
    JOIN subscriptions s ON s.customer_id = c.customer_id
    JOIN plans p ON p.plan_id = s.plan_id
),
merged AS (
    SELECT x.*, e.sessions, e.session_duration_sec, e.feature, e.date
    FROM x JOIN engagement e ON e.customer_id = x.customer_id
),
scores AS (
    SELECT customer_id,
           CAST(COALESCE(SUM(session_duration_sec), 0) AS BIGINT) AS total_duration,
           CAST(SUM(sessions) AS BIGINT) AS total_sessions,
           CAST(SUM(sessions) + COALESCE(SUM(session_duration_sec), 0) / 100 AS DOUBLE) AS engagement_score
    FROM merged GROUP BY customer_id
)
SELECT * FROM scores
