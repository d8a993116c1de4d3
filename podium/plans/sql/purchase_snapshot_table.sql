-- Weekly snapshots: each member's last 28 days as known then, and whether it buys in the next seven.
WITH ev AS (
    SELECT * REPLACE (lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS action)
    FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival_ts) AS rn FROM activity)
    WHERE rn = 1
), s AS (
    SELECT DATE '2026-02-04' + CAST(7 * i AS INTEGER) AS snapshot, member_id
    FROM members, range(21) t(i) WHERE joined_ts < DATE '2026-02-04' + CAST(7 * i AS INTEGER)
), f AS (
    SELECT s.snapshot, s.member_id, count(*) AS n_events, count(*) FILTER (WHERE action = 'buy') AS n_buy,
           sum(CAST(amount AS DECIMAL(18, 2))) FILTER (WHERE action = 'buy') AS spend, max(event_ts) AS last_ts
    FROM s JOIN ev ON ev.member_id = s.member_id AND event_ts >= s.snapshot - INTERVAL 28 DAY AND event_ts < s.snapshot
    WHERE arrival_ts < s.snapshot AND action IN ('view', 'cart', 'buy', 'return', 'login')
    GROUP BY 1, 2
), l AS (
    SELECT DISTINCT s.snapshot, s.member_id
    FROM s JOIN ev ON ev.member_id = s.member_id AND event_ts >= s.snapshot AND event_ts < s.snapshot + INTERVAL 7 DAY
    WHERE action = 'buy'
)
SELECT s.snapshot, s.member_id, coalesce(n_events, 0) AS n_events, coalesce(n_buy, 0) AS n_buy,
       CAST(coalesce(spend, 0) AS DECIMAL(18, 2)) AS spend,
       date_diff('microsecond', last_ts, CAST(s.snapshot AS TIMESTAMP)) / 86400000000.0 AS days_since_last,
       CAST(l.member_id IS NOT NULL AS INTEGER) AS label
FROM s LEFT JOIN f ON f.snapshot = s.snapshot AND f.member_id = s.member_id
LEFT JOIN l ON l.snapshot = s.snapshot AND l.member_id = s.member_id
