-- Distinct invoices and their total per issue month and status.
-- DuckDB dialect; tables are views under their own names. Money ratios are
-- computed in integer cents and rounded half away from zero.
SELECT strftime(CAST(timezone('UTC', issued_at) AS DATE), '%Y-%m') AS issue_month, status,
       CAST(COUNT(*) AS BIGINT) AS invoices, CAST(COALESCE(SUM(total_usd), 0) AS DECIMAL(18,2)) AS total_usd
FROM (SELECT DISTINCT invoice_id, status, total_usd, issued_at FROM billing_invoices)
GROUP BY 1, 2
