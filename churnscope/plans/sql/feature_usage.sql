-- Sessions, duration and customers per feature.
-- DuckDB dialect; tables are views under their own names. Money ratios are
-- computed in integer cents and rounded half away from zero.
SELECT feature, CAST(SUM(sessions) AS BIGINT) AS total_sessions,
       CAST(COALESCE(SUM(session_duration_sec), 0) AS BIGINT) AS total_duration_sec,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customers
FROM engagement GROUP BY feature
