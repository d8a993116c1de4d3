-- Buys and returns whose amount is implausible for price times quantity.
WITH ev AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival_ts) AS rn FROM activity
    ) WHERE rn = 1
), x AS (
    SELECT e.event_id, e.member_id, e.product_id, e.amount, p.price * e.qty AS expected,
           abs(e.amount) / (p.price * e.qty) AS ratio
    FROM ev e JOIN products p ON p.product_id = e.product_id
    WHERE lower(regexp_replace(e.action, '^\s+|\s+$', '', 'g')) IN ('buy', 'return')
      AND e.amount IS NOT NULL AND e.qty > 0
)
SELECT * FROM x WHERE ratio > 10 OR ratio < 0.1
