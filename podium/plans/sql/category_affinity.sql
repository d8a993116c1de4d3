-- Per member and category: product events before the cutoff, share and rank.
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
, c AS (
    SELECT e.member_id, p.category, count(*) AS n_events, count(*) FILTER (WHERE e.action = 'buy') AS n_buy
    FROM evc e JOIN products p USING (product_id)
    WHERE e.action IN ('view', 'cart', 'buy') GROUP BY 1, 2
)
SELECT member_id, category, n_events, n_buy,
       n_events / sum(n_events) OVER (PARTITION BY member_id) AS share,
       CAST(row_number() OVER (PARTITION BY member_id ORDER BY n_events DESC, category) AS INTEGER) AS rank
FROM c
