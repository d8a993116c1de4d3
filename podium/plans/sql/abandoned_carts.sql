-- Carts whose product the member did not buy within 24 hours.
WITH ev AS (
    SELECT event_id, member_id, product_id, event_ts, qty, lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS action
    FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival_ts) AS rn FROM activity)
    WHERE rn = 1 AND arrival_ts <= event_ts + INTERVAL 24 HOUR AND member_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT event_id, member_id, product_id, event_ts AS cart_ts, qty
FROM ev c
WHERE action = 'cart' AND event_ts < TIMESTAMP '2026-06-28'
  AND NOT EXISTS (
    SELECT 1 FROM ev b
    WHERE b.action = 'buy' AND b.member_id = c.member_id AND b.product_id = c.product_id
      AND b.event_ts BETWEEN c.event_ts AND c.event_ts + INTERVAL 24 HOUR)
