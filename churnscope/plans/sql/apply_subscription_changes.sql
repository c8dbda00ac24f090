-- The snapshot with the change feed merged in: the last version decides.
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
r AS (
    SELECT *, row_number() OVER (PARTITION BY subscription_id ORDER BY t DESC, kind DESC, change_id DESC) AS rn
    FROM v
)
SELECT subscription_id, customer_id, plan_id, status, mrr_usd, start_date, end_date, t AS updated_at
FROM r WHERE rn = 1 AND op <> 'delete'
