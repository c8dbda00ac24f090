-- All pairs sharing a contact-email domain outside the ignored list.
-- DuckDB dialect; tables are views under their own names. Money ratios are
-- computed in integer cents and rounded half away from zero.
WITH dom AS (
    SELECT customer_id, split_part(lower(contact_email), '@', 2) AS d
    FROM customers WHERE contact_email IS NOT NULL
),
dpairs AS (
    SELECT a.customer_id AS id1, b.customer_id AS id2, a.d AS shared_domain
    FROM dom a JOIN dom b ON a.d = b.d AND a.customer_id < b.customer_id
    WHERE a.d NOT IN ('gmail.com', 'yahoo.com', 'hotmail.com', 'outlook.com', 'protonmail.com', 'icloud.com', 'startup.co', 'corp.net', 'company.io', 'enterprise.com', 'tech.dev')
)
SELECT id1 AS customer_id_1, id2 AS customer_id_2, shared_domain FROM dpairs
