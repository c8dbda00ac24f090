-- Sessions split by more than 30 minutes of inactivity.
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
e AS (
    SELECT user_id, event_time, session_duration_sec,
           CASE WHEN LAG(event_time) OVER (PARTITION BY user_id ORDER BY event_time) IS NULL
                  OR event_time - LAG(event_time) OVER (PARTITION BY user_id ORDER BY event_time) > INTERVAL 30 MINUTE
                THEN 1 ELSE 0 END AS starts
    FROM activity WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
n AS (SELECT *, SUM(starts) OVER (PARTITION BY user_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS session_no FROM e)
SELECT user_id, CAST(session_no AS INTEGER) AS session_no, MIN(event_time) AS session_start,
       MAX(event_time) AS session_end, CAST(COUNT(*) AS BIGINT) AS events,
       CAST(SUM(session_duration_sec) AS DOUBLE) AS total_duration_sec
FROM n GROUP BY user_id, session_no
