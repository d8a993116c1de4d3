-- Per member: catalog price level of views and buys, and the discounted-buy share.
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
SELECT e.member_id,
       avg(p.price) FILTER (WHERE e.action = 'view') AS mean_view_price,
       max(p.price) FILTER (WHERE e.action = 'view') AS max_view_price,
       avg(p.price) FILTER (WHERE e.action = 'buy') AS mean_buy_price,
       avg(CASE WHEN e.amount < p.price * e.qty - 0.005 THEN 1.0 ELSE 0.0 END)
           FILTER (WHERE e.action = 'buy' AND e.amount IS NOT NULL AND e.qty > 0) AS discount_share
FROM evc e JOIN products p USING (product_id)
WHERE e.action IN ('view', 'buy')
GROUP BY e.member_id
