-- Every subscription-usage row with churn flag, totals, score and segment.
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
),
edges AS (
    SELECT quantile_cont(engagement_score, 1/3) AS q1, quantile_cont(engagement_score, 2/3) AS q2
    FROM scores
),
seg AS (
    SELECT s.*, CASE WHEN engagement_score <= q1 THEN 'Low' WHEN engagement_score <= q2 THEN 'Medium'
                     ELSE 'High' END AS segment
    FROM scores s, edges
),
analysis AS (
    SELECT m.customer_id, m.company_name, m.is_active, m.churned_at, m.plan_tier, m.start_date,
           m.end_date, m.sessions, m.session_duration_sec, m.feature, m.date,
           CAST(CASE WHEN m.churned_at IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS churn_flag,
           seg.total_duration, seg.total_sessions, seg.engagement_score, seg.segment
    FROM merged m JOIN seg ON seg.customer_id = m.customer_id
)
SELECT * FROM analysis
