-- Member activity in the 24 hours and 7 days strictly before each event.
WITH ev AS (
    SELECT event_id, member_id, event_ts, arrival_ts, product_id, qty, amount, session_id,
           CASE WHEN lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) IN ('view', 'cart', 'buy', 'return', 'login')
                THEN lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) END AS action
    FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival_ts) AS rn FROM activity)
    WHERE rn = 1
), s AS (SELECT * FROM ev WHERE member_id IS NOT NULL AND action IS NOT NULL)
SELECT a.event_id, a.member_id, a.event_ts,
       count(b.event_id) FILTER (WHERE b.event_ts >= a.event_ts - INTERVAL 24 HOUR) AS n_24h,
       count(b.event_id) AS n_7d,
       CAST(coalesce(sum(CAST(b.amount AS DECIMAL(18,2))) FILTER (WHERE b.action = 'buy'), 0) AS DECIMAL(18,2)) AS buy_amount_7d
FROM s a LEFT JOIN s b ON b.member_id = a.member_id AND b.event_ts < a.event_ts
     AND b.event_ts >= a.event_ts - INTERVAL 7 DAY
GROUP BY a.event_id, a.member_id, a.event_ts
