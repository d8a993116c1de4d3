-- Sessions split at gaps over 30 minutes.
WITH ev AS (
    SELECT event_id, member_id, event_ts, arrival_ts, product_id, qty, amount, session_id,
           CASE WHEN lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) IN ('view', 'cart', 'buy', 'return', 'login')
                THEN lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) END AS action
    FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival_ts) AS rn FROM activity)
    WHERE rn = 1
), s AS (SELECT * FROM ev WHERE member_id IS NOT NULL AND action IS NOT NULL)
, g AS (
    SELECT *, CASE WHEN lag(event_ts) OVER w IS NULL
                     OR date_diff('microsecond', lag(event_ts) OVER w, event_ts) > 1800 * 1e6 THEN 1 ELSE 0 END AS st
    FROM s WINDOW w AS (PARTITION BY member_id ORDER BY event_ts, event_id)
), n AS (
    SELECT *, sum(st) OVER (PARTITION BY member_id ORDER BY event_ts, event_id
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no FROM g
)
SELECT member_id, CAST(session_no AS BIGINT) AS session_no, min(event_ts) AS start_ts, max(event_ts) AS end_ts,
       date_diff('microsecond', min(event_ts), max(event_ts)) / 1e6 AS duration_s,
       count(*) AS n_events, count(*) FILTER (WHERE action = 'buy') AS n_buy
FROM n GROUP BY member_id, session_no
