-- Sessions in which one product was viewed in vain and another bought after that view.
WITH ev AS (
    SELECT * REPLACE (lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS action)
    FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival_ts) AS rn FROM activity)
    WHERE rn = 1
), swaps AS (
    SELECT DISTINCT v.session_id, v.product_id AS x, b.product_id AS y
    FROM ev v JOIN ev b ON v.session_id = b.session_id AND b.event_ts > v.event_ts
    WHERE v.action = 'view' AND b.action = 'buy' AND v.product_id IS NOT NULL AND b.product_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM ev o WHERE o.session_id = v.session_id AND o.product_id = v.product_id AND o.action = 'buy')
)
SELECT least(x, y) AS product_a, greatest(x, y) AS product_b, count(*) FILTER (WHERE x < y) AS n_b_for_a,
       count(*) FILTER (WHERE x > y) AS n_a_for_b, count(*) AS n_sessions
FROM swaps GROUP BY 1, 2
