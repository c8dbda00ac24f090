-- Pairs with team members of equal canonical email and the matching row pairs.
-- DuckDB dialect; tables are views under their own names. Money ratios are
-- computed in integer cents and rounded half away from zero.
WITH canon AS (
    SELECT member_id, customer_id, lower(regexp_replace(trim(email), '\+[^@]+', '')) AS canonical_email
    FROM team_members
),
mpairs AS (
    SELECT a.customer_id AS id1, b.customer_id AS id2, COUNT(*) AS shared_member_count
    FROM canon a JOIN canon b ON a.canonical_email = b.canonical_email AND a.customer_id < b.customer_id
    GROUP BY a.customer_id, b.customer_id
)
SELECT id1 AS customer_id_1, id2 AS customer_id_2, CAST(shared_member_count AS BIGINT) AS shared_member_count FROM mpairs
