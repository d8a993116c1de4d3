-- Per member: shares of events by part of day and on weekends, before the cutoff.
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
SELECT member_id, count(*) AS n_events,
       count(*) FILTER (WHERE hour(event_ts) < 6) / count(*) AS share_night,
       count(*) FILTER (WHERE hour(event_ts) BETWEEN 6 AND 11) / count(*) AS share_morning,
       count(*) FILTER (WHERE hour(event_ts) BETWEEN 12 AND 17) / count(*) AS share_afternoon,
       count(*) FILTER (WHERE hour(event_ts) >= 18) / count(*) AS share_evening,
       count(*) FILTER (WHERE isodow(event_ts) IN (6, 7)) / count(*) AS weekend_share
FROM evc GROUP BY member_id
