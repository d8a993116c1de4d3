-- The twelve products with the most distinct buyers in the week before the holdout.
WITH ev AS (
    SELECT event_id, member_id, event_ts, product_id, qty, amount, session_id,
           CASE WHEN lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) IN ('view', 'cart', 'buy', 'return', 'login')
                THEN lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) END AS action
    FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival_ts) AS rn FROM activity)
    WHERE rn = 1
), rep AS (
    SELECT member_id, CAST(row_number() OVER (PARTITION BY member_id ORDER BY n_buys DESC, last_ts DESC, product_id) AS INTEGER) AS rank,
           product_id, n_buys
    FROM (
        SELECT member_id, product_id, count(*) AS n_buys, max(event_ts) AS last_ts FROM ev
        WHERE action = 'buy' AND member_id IS NOT NULL AND product_id IS NOT NULL
          AND event_ts >= TIMESTAMP '2026-05-27' AND event_ts < TIMESTAMP '2026-06-24'
        GROUP BY 1, 2
    )
    QUALIFY rank <= 12
), pop AS (
    SELECT CAST(row_number() OVER (ORDER BY n_buyers DESC, units DESC, product_id) AS INTEGER) AS rank, product_id, n_buyers, units
    FROM (
        SELECT e.product_id, count(DISTINCT e.member_id) AS n_buyers, CAST(sum(coalesce(e.qty, 0)) AS BIGINT) AS units
        FROM ev e JOIN products p USING (product_id)
        WHERE e.action = 'buy' AND e.member_id IS NOT NULL
          AND e.event_ts >= TIMESTAMP '2026-06-17' AND e.event_ts < TIMESTAMP '2026-06-24'
        GROUP BY 1
    )
    QUALIFY rank <= 12
)
SELECT * FROM pop
