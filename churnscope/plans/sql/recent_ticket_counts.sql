-- Tickets per customer in the six months before the report instant.
-- DuckDB dialect; tables are views under their own names. Money ratios are
-- computed in integer cents and rounded half away from zero.
SELECT c.customer_id, CAST(COUNT(t.ticket_id) AS BIGINT) AS tickets_6m
FROM customers c LEFT JOIN support_tickets t
  ON t.customer_id = c.customer_id AND t.created_at >= TIMESTAMPTZ '2026-04-01 00:00:00+00'
 AND t.created_at < TIMESTAMPTZ '2026-10-01 00:00:00+00'
GROUP BY c.customer_id
