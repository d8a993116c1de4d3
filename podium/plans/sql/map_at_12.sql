-- Mean average precision at 12 of the recommendations on the holdout week.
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
), served AS (
    SELECT DISTINCT member_id FROM ev WHERE member_id IS NOT NULL AND action IS NOT NULL AND event_ts < TIMESTAMP '2026-06-24'
), allc AS (
    SELECT member_id, rank AS k, product_id FROM rep
    UNION ALL
    SELECT s.member_id, 100 + pop.rank AS k, pop.product_id FROM served s, pop
    WHERE NOT EXISTS (SELECT 1 FROM rep WHERE rep.member_id = s.member_id AND rep.product_id = pop.product_id)
), rec AS (
    SELECT member_id, CAST(row_number() OVER (PARTITION BY member_id ORDER BY k) AS INTEGER) AS rank, product_id
    FROM allc WHERE member_id IN (SELECT member_id FROM served)
    QUALIFY rank <= 12
)
, act AS (
    SELECT DISTINCT member_id, product_id FROM ev WHERE action = 'buy' AND member_id IS NOT NULL AND product_id IS NOT NULL
      AND event_ts >= TIMESTAMP '2026-06-24' AND event_ts < TIMESTAMP '2026-07-01'
), sz AS (SELECT member_id, count(*) AS n FROM act GROUP BY member_id),
hits AS (
    SELECT r.member_id, r.rank, CASE WHEN a.product_id IS NOT NULL THEN 1 ELSE 0 END AS rel
    FROM rec r LEFT JOIN act a ON a.member_id = r.member_id AND a.product_id = r.product_id
), p AS (
    SELECT member_id, sum(rel * cum / rank) AS s FROM (
        SELECT *, sum(rel) OVER (PARTITION BY member_id ORDER BY rank) AS cum FROM hits
    ) GROUP BY member_id
)
SELECT count(*) AS n_members, avg(coalesce(p.s, 0) / least(sz.n, 12)) AS map12
FROM sz LEFT JOIN p USING (member_id)
