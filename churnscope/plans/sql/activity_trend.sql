-- Sessions and active customers per day.
-- DuckDB dialect; tables are views under their own names. Money ratios are
-- computed in integer cents and rounded half away from zero.
SELECT date, CAST(SUM(sessions) AS BIGINT) AS sessions, CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS active_customers
FROM engagement GROUP BY date
