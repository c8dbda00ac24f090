-- Each customer's most recently started subscription.
-- DuckDB dialect; tables are views under their own names. Money ratios are
-- computed in integer cents and rounded half away from zero.
WITH latest AS (
    SELECT customer_id, subscription_id, plan_id, start_date, status
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY customer_id
            ORDER BY start_date DESC NULLS FIRST, subscription_id DESC) AS rn
        FROM subscriptions
    ) WHERE rn = 1
)
SELECT * FROM latest
