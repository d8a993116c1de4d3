-- Daily buys and units of every catalog product, zero days filled.
WITH ev AS (
    SELECT event_id, member_id, event_ts, product_id, qty, amount, session_id,
           CASE WHEN lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) IN ('view', 'cart', 'buy', 'return', 'login')
                THEN lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) END AS action
    FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival_ts) AS rn FROM activity)
    WHERE rn = 1
), d AS (
    SELECT product_id, CAST(event_ts AS DATE) AS day, count(*) AS n, sum(qty) AS u FROM ev WHERE action = 'buy' GROUP BY 1, 2
), series AS (
    SELECT p.product_id, CAST(g.day AS DATE) AS day, coalesce(d.n, 0) AS n_buy, CAST(coalesce(d.u, 0) AS BIGINT) AS units
    FROM products p
    CROSS JOIN (SELECT unnest(generate_series(DATE '2026-01-01', DATE '2026-06-30', INTERVAL 1 DAY)) AS day) g
    LEFT JOIN d ON d.product_id = p.product_id AND d.day = CAST(g.day AS DATE)
)
SELECT * FROM series
