-- Weekly engagement per product.
WITH ev AS (
    SELECT event_id, member_id, event_ts, product_id, qty, amount, session_id,
           CASE WHEN lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) IN ('view', 'cart', 'buy', 'return', 'login')
                THEN lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) END AS action
    FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival_ts) AS rn FROM activity)
    WHERE rn = 1
)
SELECT product_id, CAST(date_trunc('week', event_ts) AS DATE) AS week,
       count(*) FILTER (WHERE action = 'view') AS n_view, count(*) FILTER (WHERE action = 'cart') AS n_cart,
       count(*) FILTER (WHERE action = 'buy') AS n_buy, count(*) FILTER (WHERE action = 'return') AS n_return,
       count(DISTINCT member_id) FILTER (WHERE action = 'buy') AS n_buyers,
       CAST(coalesce(sum(qty) FILTER (WHERE action = 'buy'), 0) AS BIGINT) AS units,
       CASE WHEN count(*) FILTER (WHERE action = 'buy') > 0
            THEN count(*) FILTER (WHERE action = 'return') / count(*) FILTER (WHERE action = 'buy') END AS return_rate
FROM ev WHERE product_id IS NOT NULL AND action IN ('view', 'cart', 'buy', 'return')
GROUP BY 1, 2
