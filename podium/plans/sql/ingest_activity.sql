-- Valid activity rows (known member id, one of the five actions), each event once, with its date.
WITH v AS (
    SELECT * EXCLUDE (action), lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS action FROM activity
    WHERE member_id IS NOT NULL
      AND lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) IN ('view', 'cart', 'buy', 'return', 'login')
)
SELECT event_id, member_id, event_ts, arrival_ts, action, product_id, qty, amount, currency, device, session_id,
       payload, CAST(event_ts AS DATE) AS event_date
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival_ts) AS rn FROM v) WHERE rn = 1
