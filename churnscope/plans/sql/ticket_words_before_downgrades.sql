-- Words of ticket subjects before downgrades and otherwise. DuckDB dialect.
WITH kinds AS (
    SELECT lower(subject) AS subject, COALESCE((
        SELECT bool_or(t.created_at::TIMESTAMP < later.start_date AND t.created_at::TIMESTAMP >= later.start_date - INTERVAL 30 DAY)
        FROM subscriptions later JOIN plans cheap USING (plan_id)
        WHERE later.customer_id = t.customer_id AND EXISTS (
            SELECT 1 FROM subscriptions sooner JOIN plans dear USING (plan_id)
            WHERE sooner.customer_id = later.customer_id AND sooner.end_date <= later.start_date
              AND dear.monthly_price_usd > cheap.monthly_price_usd)), false) AS early
    FROM support_tickets t WHERE subject IS NOT NULL
),
words AS (SELECT early, unnest(list_distinct(regexp_extract_all(subject, '[\p{L}\p{Nd}]+'))) AS word FROM kinds)
SELECT word, COUNT(*) FILTER (early) AS early_tickets, COUNT(*) FILTER (NOT early) AS ordinary_tickets,
    CASE WHEN (SELECT bool_or(early) FROM kinds) AND COUNT(*) FILTER (NOT early) > 0
         THEN (COUNT(*) FILTER (early) / (SELECT COUNT(*) FROM kinds WHERE early))
            / (COUNT(*) FILTER (NOT early) / (SELECT COUNT(*) FROM kinds WHERE NOT early)) END AS lift
FROM words GROUP BY word
