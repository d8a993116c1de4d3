-- Per member: events by action in the 7, 30 and 90 days before the cutoff.
WITH ev AS (
    SELECT event_id, member_id, event_ts, arrival_ts, product_id, qty, amount, session_id,
           CASE WHEN lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) IN ('view', 'cart', 'buy', 'return', 'login')
                THEN lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) END AS action
    FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival_ts) AS rn FROM activity)
    WHERE rn = 1
)
SELECT m.member_id,
       coalesce(count(e.event_id) FILTER (WHERE e.action = 'view' AND e.event_ts >= m.cutoff_ts - INTERVAL 7 DAY), 0) AS n_view_7d,
       coalesce(count(e.event_id) FILTER (WHERE e.action = 'cart' AND e.event_ts >= m.cutoff_ts - INTERVAL 7 DAY), 0) AS n_cart_7d,
       coalesce(count(e.event_id) FILTER (WHERE e.action = 'buy' AND e.event_ts >= m.cutoff_ts - INTERVAL 7 DAY), 0) AS n_buy_7d,
       coalesce(count(e.event_id) FILTER (WHERE e.action = 'return' AND e.event_ts >= m.cutoff_ts - INTERVAL 7 DAY), 0) AS n_return_7d,
       coalesce(count(e.event_id) FILTER (WHERE e.action = 'login' AND e.event_ts >= m.cutoff_ts - INTERVAL 7 DAY), 0) AS n_login_7d,
       coalesce(count(e.event_id) FILTER (WHERE e.action = 'view' AND e.event_ts >= m.cutoff_ts - INTERVAL 30 DAY), 0) AS n_view_30d,
       coalesce(count(e.event_id) FILTER (WHERE e.action = 'cart' AND e.event_ts >= m.cutoff_ts - INTERVAL 30 DAY), 0) AS n_cart_30d,
       coalesce(count(e.event_id) FILTER (WHERE e.action = 'buy' AND e.event_ts >= m.cutoff_ts - INTERVAL 30 DAY), 0) AS n_buy_30d,
       coalesce(count(e.event_id) FILTER (WHERE e.action = 'return' AND e.event_ts >= m.cutoff_ts - INTERVAL 30 DAY), 0) AS n_return_30d,
       coalesce(count(e.event_id) FILTER (WHERE e.action = 'login' AND e.event_ts >= m.cutoff_ts - INTERVAL 30 DAY), 0) AS n_login_30d,
       coalesce(count(e.event_id) FILTER (WHERE e.action = 'view' AND e.event_ts >= m.cutoff_ts - INTERVAL 90 DAY), 0) AS n_view_90d,
       coalesce(count(e.event_id) FILTER (WHERE e.action = 'cart' AND e.event_ts >= m.cutoff_ts - INTERVAL 90 DAY), 0) AS n_cart_90d,
       coalesce(count(e.event_id) FILTER (WHERE e.action = 'buy' AND e.event_ts >= m.cutoff_ts - INTERVAL 90 DAY), 0) AS n_buy_90d,
       coalesce(count(e.event_id) FILTER (WHERE e.action = 'return' AND e.event_ts >= m.cutoff_ts - INTERVAL 90 DAY), 0) AS n_return_90d,
       coalesce(count(e.event_id) FILTER (WHERE e.action = 'login' AND e.event_ts >= m.cutoff_ts - INTERVAL 90 DAY), 0) AS n_login_90d
FROM members m LEFT JOIN ev e ON e.member_id = m.member_id AND e.action IS NOT NULL
     AND e.event_ts < m.cutoff_ts AND e.event_ts >= m.cutoff_ts - INTERVAL 90 DAY
GROUP BY m.member_id
