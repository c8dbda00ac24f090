-- Team members with their canonical email.
-- DuckDB dialect; tables are views under their own names. Money ratios are
-- computed in integer cents and rounded half away from zero.
WITH canon AS (
    SELECT member_id, customer_id, lower(regexp_replace(trim(email), '\+[^@]+', '')) AS canonical_email
    FROM team_members
)
SELECT * FROM canon
