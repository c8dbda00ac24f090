-- One row per company after merging accounts that agree in name, domain and members.
-- DuckDB dialect.
WITH RECURSIVE pairs AS (
    SELECT customer_id_1 AS a, customer_id_2 AS b FROM {similar_company_names}
    SEMI JOIN {shared_domain_pairs} USING (customer_id_1, customer_id_2)
    SEMI JOIN {shared_member_pairs} USING (customer_id_1, customer_id_2)
),
edges AS (SELECT a, b FROM pairs UNION SELECT b, a FROM pairs),
reach AS (
    SELECT customer_id, customer_id AS other FROM customers
    UNION SELECT r.customer_id, e.b FROM reach r JOIN edges e ON e.a = r.other
),
lead AS (SELECT customer_id, MIN(other) AS survivor FROM reach GROUP BY customer_id),
paid AS (
    SELECT customer_id, SUM(total_usd) AS total
    FROM (SELECT DISTINCT ON (invoice_id) * FROM billing_invoices) WHERE status = 'paid' GROUP BY customer_id
)
SELECT survivor AS customer_id, MAX(company_name) FILTER (c.customer_id = survivor) AS company_name,
    COUNT(*) AS merged_accounts,
    SUM((SELECT COUNT(*) FROM subscriptions s WHERE s.customer_id = c.customer_id))::BIGINT AS subscriptions,
    SUM((SELECT COUNT(*) FROM support_tickets t WHERE t.customer_id = c.customer_id))::BIGINT AS tickets,
    COALESCE(SUM(total), 0)::DECIMAL(18,2) AS paid_total_usd, bool_and(churned_at IS NOT NULL) AS churned
FROM customers c JOIN lead USING (customer_id) LEFT JOIN paid USING (customer_id)
GROUP BY survivor
