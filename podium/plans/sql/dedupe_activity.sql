-- Each event once, as first delivered, with its number of deliveries.
SELECT event_id, member_id, event_ts, arrival_ts, action, product_id, qty, amount,
       currency, device, session_id, payload, n_copies
FROM (
    SELECT *,
           row_number() OVER (PARTITION BY event_id ORDER BY arrival_ts) AS rn,
           count(*) OVER (PARTITION BY event_id) AS n_copies
    FROM activity
)
WHERE rn = 1
