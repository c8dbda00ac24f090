-- Monthly signup cohorts and the share still subscribed in each later month up to 2026-09.
-- DuckDB dialect; tables are views under their own names. Money ratios are
-- computed in integer cents and rounded half away from zero.
WITH s AS (SELECT customer_id, start_date, end_date FROM subscriptions WHERE start_date IS NOT NULL),
coh AS (SELECT customer_id, date_trunc('month', MIN(start_date)) AS cohort FROM s GROUP BY customer_id),
sizes AS (SELECT cohort, COUNT(*) AS n FROM coh WHERE cohort <= DATE '2026-09-01' GROUP BY cohort),
grid AS (
    SELECT cohort, n, unnest(range(0, datediff('month', cohort, DATE '2026-09-01') + 1)) AS month_offset
    FROM sizes
),
act AS (
    SELECT g.cohort, g.month_offset, COUNT(DISTINCT c.customer_id) AS a
    FROM grid g
    JOIN coh c ON c.cohort = g.cohort
    JOIN s ON s.customer_id = c.customer_id
     AND s.start_date <= last_day(CAST(g.cohort + to_months(CAST(g.month_offset AS INTEGER)) AS DATE))
     AND (s.end_date IS NULL OR s.end_date >= CAST(g.cohort + to_months(CAST(g.month_offset AS INTEGER)) AS DATE))
    GROUP BY g.cohort, g.month_offset
)
SELECT strftime(g.cohort, '%Y-%m') AS cohort_month, CAST(g.month_offset AS INTEGER) AS month_offset,
       CAST(g.n AS BIGINT) AS cohort_customers, CAST(COALESCE(a, 0) AS BIGINT) AS active_customers,
       CAST(CAST(sign(COALESCE(a, 0) * 10000) * sign(g.n) * ((2 * abs(CAST(COALESCE(a, 0) * 10000 AS HUGEINT)) + abs(CAST(g.n AS HUGEINT))) // NULLIF(2 * abs(CAST(g.n AS HUGEINT)), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(9,2)) AS retention_pct
FROM grid g LEFT JOIN act ON act.cohort = g.cohort AND act.month_offset = g.month_offset
