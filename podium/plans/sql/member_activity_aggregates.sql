-- Per member: activity by action and money before the cutoff.
WITH ev AS (
    SELECT event_id, member_id, event_ts, arrival_ts, product_id, qty, amount, session_id,
           CASE WHEN lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) IN ('view', 'cart', 'buy', 'return', 'login')
                THEN lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) END AS action
    FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival_ts) AS rn FROM activity)
    WHERE rn = 1
), evc AS (
    SELECT ev.*, m.cutoff_ts FROM ev JOIN members m USING (member_id)
    WHERE ev.action IS NOT NULL AND ev.event_ts < m.cutoff_ts
)
, agg AS (
    SELECT member_id,
           count(*) FILTER (WHERE action = 'view') AS n_view, count(*) FILTER (WHERE action = 'cart') AS n_cart,
           count(*) FILTER (WHERE action = 'buy') AS n_buy, count(*) FILTER (WHERE action = 'return') AS n_return,
           count(*) FILTER (WHERE action = 'login') AS n_login,
           sum(CAST(amount AS DECIMAL(18,2))) FILTER (WHERE action = 'buy') AS spend,
           sum(CAST(amount AS DECIMAL(18,2))) FILTER (WHERE action = 'return') AS refund,
           count(DISTINCT product_id) FILTER (WHERE action IN ('view', 'cart', 'buy')) AS n_products,
           count(DISTINCT CAST(event_ts AS DATE)) AS n_active_days,
           min(event_ts) AS first_ts, max(event_ts) AS last_ts
    FROM evc GROUP BY member_id
)
SELECT m.member_id, coalesce(n_view, 0) AS n_view, coalesce(n_cart, 0) AS n_cart, coalesce(n_buy, 0) AS n_buy,
       coalesce(n_return, 0) AS n_return, coalesce(n_login, 0) AS n_login,
       CAST(coalesce(spend, 0) AS DECIMAL(18,2)) AS spend, CAST(coalesce(refund, 0) AS DECIMAL(18,2)) AS refund,
       coalesce(n_products, 0) AS n_products, coalesce(n_active_days, 0) AS n_active_days, first_ts, last_ts
FROM members m LEFT JOIN agg USING (member_id)
