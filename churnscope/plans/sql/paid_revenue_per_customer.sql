-- Distinct paid invoices and their total per customer.
-- DuckDB dialect; tables are views under their own names. Money ratios are
-- computed in integer cents and rounded half away from zero.
WITH paid AS (
    SELECT customer_id, COUNT(*) AS paid_invoices, SUM(total_usd) AS paid_total
    FROM (SELECT DISTINCT invoice_id, customer_id, total_usd
          FROM billing_invoices WHERE status = 'paid')
    GROUP BY customer_id
)
SELECT c.customer_id, CAST(COALESCE(paid_invoices, 0) AS BIGINT) AS paid_invoices,
       CAST(COALESCE(paid_total, 0) AS DECIMAL(18,2)) AS paid_total_usd
FROM customers c LEFT JOIN paid USING (customer_id)
