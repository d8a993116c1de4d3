-- Population stability index of model-table features between train and test members.
WITH ev AS (
    SELECT event_id, member_id, event_ts, arrival_ts,
           lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS action
    FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival_ts) AS rn FROM activity) WHERE rn = 1
), k AS (
    SELECT ev.member_id, count(*) AS n FROM ev JOIN members m USING (member_id)
    WHERE ev.action IN ('view', 'cart', 'buy', 'return', 'login') AND ev.event_ts < m.cutoff_ts AND ev.arrival_ts < m.cutoff_ts
    GROUP BY ev.member_id
), t AS (
    SELECT m.member_id, m.split,
           CASE WHEN m.income >= 0 THEN m.income END AS income,
           CAST(CASE WHEN m.birth_year BETWEEN 1901 AND 2015 THEN 2026 - m.birth_year END AS DOUBLE) AS age,
           date_diff('microsecond', m.joined_ts, m.cutoff_ts) / 86400e6 AS tenure_days,
           CAST(coalesce(k.n, 0) AS DOUBLE) AS n_events
    FROM members m LEFT JOIN k USING (member_id)
), l AS (
    SELECT member_id, split, 'income' AS feature, income AS value FROM t
    UNION ALL SELECT member_id, split, 'age', age FROM t
    UNION ALL SELECT member_id, split, 'tenure_days', tenure_days FROM t
    UNION ALL SELECT member_id, split, 'n_events', n_events FROM t
), tr AS (
    SELECT feature, value, count(*) OVER (PARTITION BY feature ORDER BY value RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le,
           count(*) OVER (PARTITION BY feature) AS n
    FROM l WHERE split = 'train' AND value IS NOT NULL
), e AS (
    SELECT feature, k, min(value) AS edge FROM tr, range(1, 10) r(k) WHERE le * 10 >= k * n GROUP BY feature, k
), b AS (
    SELECT l.feature, l.split,
           CASE WHEN l.value IS NULL THEN 10 ELSE (SELECT count(*) FROM e WHERE e.feature = l.feature AND e.edge < l.value) END AS bin
    FROM l
), sz AS (SELECT feature, split, count(*) AS n FROM b GROUP BY 1, 2),
g AS (SELECT sz.feature, sz.split, sz.n, r.bin FROM sz, range(0, 11) r(bin)),
s AS (
    SELECT g.feature, g.split, g.n, g.bin,
           CASE WHEN coalesce(c.c, 0) = 0 THEN 0.0001 ELSE c.c / g.n END AS share
    FROM g LEFT JOIN (SELECT feature, split, bin, count(*) AS c FROM b GROUP BY 1, 2, 3) c
         ON c.feature = g.feature AND c.split = g.split AND c.bin = g.bin
)
SELECT a.feature, any_value(a.n) AS n_train, any_value(z.n) AS n_test,
       sum((z.share - a.share) * ln(z.share / a.share)) AS psi
FROM s a JOIN s z ON a.feature = z.feature AND a.bin = z.bin AND a.split = 'train' AND z.split = 'test'
GROUP BY a.feature
