-- Events whose member or product reference matches nothing.
WITH ev AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival_ts) AS rn FROM activity
    ) WHERE rn = 1
)
SELECT 'member_null' AS "check", count(*) AS n_events, CAST(0 AS BIGINT) AS n_distinct_ids
FROM ev WHERE member_id IS NULL
UNION ALL
SELECT 'member_unknown', count(*), count(DISTINCT member_id)
FROM ev WHERE member_id IS NOT NULL AND member_id NOT IN (SELECT member_id FROM members WHERE member_id IS NOT NULL)
UNION ALL
SELECT 'product_unknown', count(*), count(DISTINCT product_id)
FROM ev WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
