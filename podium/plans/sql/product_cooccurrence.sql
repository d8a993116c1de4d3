-- Pairs of products bought in the same session, counted over sessions.
WITH ev AS (
    SELECT event_id, member_id, event_ts, product_id, qty, amount, session_id,
           CASE WHEN lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) IN ('view', 'cart', 'buy', 'return', 'login')
                THEN lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) END AS action
    FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival_ts) AS rn FROM activity)
    WHERE rn = 1
)
, b AS (SELECT DISTINCT session_id, product_id FROM ev WHERE action = 'buy' AND product_id IS NOT NULL)
SELECT a.product_id AS product_a, c.product_id AS product_b, count(*) AS n_sessions
FROM b a JOIN b c ON a.session_id = c.session_id AND a.product_id < c.product_id
GROUP BY 1, 2
