-- Tickets, resolved tickets, median and 90th-percentile hours to resolution per channel and priority.
-- DuckDB dialect; tables are views under their own names. Money ratios are
-- computed in integer cents and rounded half away from zero.
WITH t AS (
    SELECT channel, priority,
           CASE WHEN resolved_at >= created_at
                THEN (epoch_us(resolved_at) - epoch_us(created_at)) / 3600000000.0 END AS hours
    FROM support_tickets
)
SELECT channel, priority, CAST(COUNT(*) AS BIGINT) AS tickets, CAST(COUNT(hours) AS BIGINT) AS resolved,
       quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.9) AS p90_hours
FROM t GROUP BY channel, priority
