-- Error of the seasonal-naive forecast per category and overall.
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
), fc AS (
    SELECT product_id, day, forecast, actual FROM (
        SELECT product_id, day, units AS actual,
               (lag(units, 7) OVER w + lag(units, 14) OVER w + lag(units, 21) OVER w + lag(units, 28) OVER w) / 4.0 AS forecast
        FROM series WINDOW w AS (PARTITION BY product_id ORDER BY day)
    ) WHERE day >= DATE '2026-06-24'
)
, e AS (
    SELECT p.category, fc.forecast - fc.actual AS err,
           CASE WHEN abs(fc.forecast) + abs(fc.actual) = 0 THEN 0.0
                ELSE 2 * abs(fc.forecast - fc.actual) / (abs(fc.forecast) + abs(fc.actual)) END AS sm
    FROM fc JOIN products p USING (product_id)
)
SELECT category, count(*) AS n, sqrt(avg(err * err)) AS rmse, avg(abs(err)) AS mae, avg(sm) AS smape FROM e GROUP BY category
UNION ALL
SELECT 'all', count(*), sqrt(avg(err * err)), avg(abs(err)), avg(sm) FROM e
