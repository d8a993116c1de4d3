-- Previous and next event of the same member for every event.
WITH ev AS (
    SELECT event_id, member_id, event_ts, arrival_ts, product_id, qty, amount, session_id,
           CASE WHEN lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) IN ('view', 'cart', 'buy', 'return', 'login')
                THEN lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) END AS action
    FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival_ts) AS rn FROM activity)
    WHERE rn = 1
), s AS (SELECT * FROM ev WHERE member_id IS NOT NULL AND action IS NOT NULL)
SELECT event_id, member_id, event_ts, action,
       row_number() OVER w AS seq,
       lag(action) OVER w AS prev_action, lag(amount) OVER w AS prev_amount,
       date_diff('microsecond', lag(event_ts) OVER w, event_ts) / 1e6 AS prev_gap_s,
       date_diff('microsecond', event_ts, lead(event_ts) OVER w) / 1e6 AS next_gap_s
FROM s
WINDOW w AS (PARTITION BY member_id ORDER BY event_ts, event_id)
