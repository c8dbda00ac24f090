-- Users reaching each onboarding step and their share of signed-up users.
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
steps AS (SELECT * FROM (VALUES (1, 'signup'), (2, 'first_login'), (3, 'workspace_created'),
                                (4, 'first_project'), (5, 'invited_teammate')) t(step_no, step)),
u AS (
    SELECT s.step_no, s.step, CAST(COUNT(DISTINCT a.user_id) AS BIGINT) AS users
    FROM steps s LEFT JOIN activity a ON a.event_type = s.step
    GROUP BY s.step_no, s.step
)
SELECT CAST(step_no AS INTEGER) AS step_no, step, users,
       CAST(CAST(sign(users * 10000) * sign((SELECT users FROM u WHERE step_no = 1)) * ((2 * abs(CAST(users * 10000 AS HUGEINT)) + abs(CAST((SELECT users FROM u WHERE step_no = 1) AS HUGEINT))) // NULLIF(2 * abs(CAST((SELECT users FROM u WHERE step_no = 1) AS HUGEINT)), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(9,2)) AS pct_of_signups
FROM u
