-- Events per active week and duration quartiles per user.
-- DuckDB dialect; tables are views under their own names. Money ratios are
-- computed in integer cents and rounded half away from zero.
WITH docs AS (
    SELECT DISTINCT log_id, doc, ingested_at FROM user_activity_logs
),
parsed AS (
    SELECT log_id, doc, ingested_at,
           CASE WHEN json_valid(doc) THEN json_type(doc) = 'OBJECT' ELSE false END AS is_object
    FROM docs
),
fields AS (
    SELECT log_id, doc, ingested_at, is_object,
        COALESCE(json_extract_string(doc, '$.member_id'), json_extract_string(doc, '$.userId'),
                 json_extract_string(doc, '$.userID')) AS user_id,
        COALESCE(json_extract_string(doc, '$.customer_id'), json_extract_string(doc, '$.customerId'))
            AS customer_id_clean,
        CASE json_type(doc, '$.timestamp')
            WHEN 'OBJECT' THEN json_extract_string(doc, '$.timestamp."$date"')
            WHEN 'VARCHAR' THEN json_extract_string(doc, '$.timestamp') END AS ts_text,
        json_extract(doc, '$.timestamp') IS NOT NULL AND json_type(doc, '$.timestamp') <> 'NULL'
            AS timestamp_present,
        json_extract_string(doc, '$.event_type') AS event_type,
        json_extract_string(doc, '$.feature') AS feature,
        json_extract(doc, '$.feature') IS NOT NULL AS has_feature,
        COALESCE(TRY_CAST(json_extract(doc, '$.session_duration_sec') AS DOUBLE), 0.0) AS session_duration_sec
    FROM parsed WHERE is_object
),
activity AS (
    SELECT log_id, user_id, customer_id_clean,
        CASE WHEN regexp_matches(ts_text, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$')
             THEN COALESCE(
                  try_strptime(regexp_replace(ts_text, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S.%f%z'),
                  try_strptime(regexp_replace(ts_text, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S%z'))
             WHEN regexp_matches(ts_text, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
             THEN try_strptime(ts_text || '+00:00', '%Y-%m-%d %H:%M:%S%z') END AS event_time,
        event_type, feature, has_feature, session_duration_sec, ingested_at, timestamp_present
    FROM fields
),
weeks AS (SELECT user_id, COUNT(*) AS c FROM activity GROUP BY user_id, CAST(floor((dayofyear(CAST(timezone('UTC', event_time) AS DATE)) + 6 - dayofweek(CAST(timezone('UTC', event_time) AS DATE))) / 7) AS INTEGER)),
avgw AS (SELECT user_id, SUM(c) / COUNT(*) AS avg_sessions_per_week FROM weeks GROUP BY user_id),
q AS (
    SELECT user_id,
           quantile_disc(session_duration_sec, 0.25) AS p25,
           quantile_disc(session_duration_sec, 0.5) AS p50,
           quantile_disc(session_duration_sec, 0.75) AS p75
    FROM activity GROUP BY user_id
)
SELECT avgw.user_id, CAST(avg_sessions_per_week AS DOUBLE) AS avg_sessions_per_week,
       CAST(p25 AS DOUBLE) AS p25, CAST(p50 AS DOUBLE) AS p50, CAST(p75 AS DOUBLE) AS p75
FROM avgw JOIN q ON avgw.user_id IS NOT DISTINCT FROM q.user_id
