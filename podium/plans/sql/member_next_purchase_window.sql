-- Whether each member buys in the holdout week, and how soon.
WITH ev AS (
    SELECT * REPLACE (lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS action)
    FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival_ts) AS rn FROM activity)
    WHERE rn = 1
), b AS (
    SELECT member_id, min(event_ts) AS first_buy_ts FROM ev
    WHERE action = 'buy' AND event_ts >= TIMESTAMP '2026-06-24' AND event_ts < TIMESTAMP '2026-07-01'
    GROUP BY 1
)
SELECT m.member_id, m.split, m.target, CAST(first_buy_ts IS NOT NULL AS INTEGER) AS buys_in_week, first_buy_ts,
       date_diff('microsecond', TIMESTAMP '2026-06-24', first_buy_ts) / 86400000000.0 AS days_to_buy
FROM members m LEFT JOIN b USING (member_id)
