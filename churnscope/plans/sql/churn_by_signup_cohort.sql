-- Accounts, churned accounts, churn rate and mean days to churn per signup month.
-- DuckDB dialect; tables are views under their own names. Money ratios are
-- computed in integer cents and rounded half away from zero.
WITH c AS (
    SELECT strftime(CAST(timezone('UTC', created_at) AS DATE), '%Y-%m') AS signup_month,
           churned_at IS NOT NULL AS churned,
           datediff('day', CAST(timezone('UTC', created_at) AS DATE), CAST(timezone('UTC', churned_at) AS DATE)) AS days
    FROM customers
)
SELECT signup_month, CAST(COUNT(*) AS BIGINT) AS customers,
       CAST(COUNT(*) FILTER (WHERE churned) AS BIGINT) AS churned_customers,
       CAST(CAST(sign(COUNT(*) FILTER (WHERE churned) * 10000) * sign(COUNT(*)) * ((2 * abs(CAST(COUNT(*) FILTER (WHERE churned) * 10000 AS HUGEINT)) + abs(CAST(COUNT(*) AS HUGEINT))) // NULLIF(2 * abs(CAST(COUNT(*) AS HUGEINT)), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(9,2)) AS churn_rate_pct,
       AVG(days) FILTER (WHERE churned) AS avg_days_to_churn
FROM c GROUP BY signup_month
