-- Every version of each subscription with its validity interval.
-- DuckDB dialect; tables are views under their own names. Money ratios are
-- computed in integer cents and rounded half away from zero.
WITH v AS (
    SELECT subscription_id, 'snapshot' AS op, updated_at AS t, 0 AS kind, CAST(NULL AS BIGINT) AS change_id,
           customer_id, plan_id, status, mrr_usd, start_date, end_date
    FROM subscriptions
    UNION ALL
    SELECT DISTINCT subscription_id, op, changed_at, 1, change_id,
           customer_id, plan_id, status, mrr_usd, start_date, end_date
    FROM subscription_changes
),
n AS (
    SELECT *, row_number() OVER win AS version_no, lead(t) OVER win AS valid_to
    FROM v WINDOW win AS (PARTITION BY subscription_id ORDER BY t, kind, change_id)
)
SELECT subscription_id, CAST(version_no AS INTEGER) AS version_no, op, t AS valid_from, valid_to,
       (valid_to IS NULL AND op <> 'delete') AS is_current,
       CASE WHEN op <> 'delete' THEN customer_id END AS customer_id,
       CASE WHEN op <> 'delete' THEN plan_id END AS plan_id,
       CASE WHEN op <> 'delete' THEN status END AS status,
       CASE WHEN op <> 'delete' THEN mrr_usd END AS mrr_usd,
       CASE WHEN op <> 'delete' THEN end_date END AS end_date
FROM n
