-- Later churn of accounts with and without each feature, over all pairs of both. DuckDB dialect.
WITH accounts AS (
    SELECT customer_id, churned_at IS NOT NULL AS churned FROM customers
    WHERE (churned_at IS NULL OR churned_at >= TIMESTAMPTZ '2026-04-01 00:00:00+00')
      AND customer_id IN (SELECT customer_id FROM engagement WHERE date < DATE '2026-04-01')
),
uses AS (SELECT DISTINCT customer_id, feature FROM engagement WHERE date < DATE '2026-04-01'),
features AS (SELECT DISTINCT feature FROM uses JOIN accounts USING (customer_id) WHERE feature IS NOT NULL),
pairs AS (
    SELECT f.feature, a.churned, (a.customer_id, f.feature) IN (SELECT (customer_id, feature) FROM uses) AS used
    FROM features f, accounts a
),
counts AS (
    SELECT feature, COUNT(*) FILTER (used) AS users, COUNT(*) FILTER (used AND churned) AS churned_users,
           COUNT(*) FILTER (NOT used) AS others, COUNT(*) FILTER (NOT used AND churned) AS churned_others
    FROM pairs GROUP BY feature
)
SELECT feature, users, churned_users,
    CAST(CASE WHEN users > 0 THEN ((20000 * churned_users + users) // (2 * users)) / 100.0 END AS DECIMAL(9,2)) AS user_churn_pct,
    others, churned_others,
    CAST(CASE WHEN others > 0 THEN ((20000 * churned_others + others) // (2 * others)) / 100.0 END AS DECIMAL(9,2)) AS other_churn_pct
FROM counts
