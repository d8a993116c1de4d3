-- The model table: cleaned attributes and activity known at the cutoff.
WITH ev AS (
    SELECT event_id, member_id, event_ts, arrival_ts, product_id, qty, amount, session_id,
           CASE WHEN lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) IN ('view', 'cart', 'buy', 'return', 'login')
                THEN lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) END AS action
    FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival_ts) AS rn FROM activity)
    WHERE rn = 1
)
, k AS (
    SELECT ev.* FROM ev JOIN members m USING (member_id)
    WHERE ev.action IS NOT NULL AND ev.event_ts < m.cutoff_ts AND ev.arrival_ts < m.cutoff_ts
), agg AS (
    SELECT member_id, count(*) AS n_events, count(*) FILTER (WHERE action = 'buy') AS n_buy,
           count(*) FILTER (WHERE action = 'return') AS n_return,
           sum(CAST(amount AS DECIMAL(18,2))) FILTER (WHERE action = 'buy') AS spend,
           count(DISTINCT product_id) FILTER (WHERE action IN ('view', 'cart', 'buy')) AS n_products,
           count(DISTINCT session_id) AS n_sessions, max(event_ts) AS last_ts
    FROM k GROUP BY member_id
)
SELECT m.member_id, m.split, m.target,
       CASE WHEN lower(regexp_replace(m.country, '^\s+|\s+$', '', 'g')) IN ('', '??') THEN NULL
            ELSE lower(regexp_replace(m.country, '^\s+|\s+$', '', 'g')) END AS country,
       lower(regexp_replace(m.channel, '^\s+|\s+$', '', 'g')) AS channel, m.plan,
       CASE WHEN m.birth_year BETWEEN 1901 AND 2015 THEN CAST(2026 - m.birth_year AS INTEGER) END AS age,
       CASE WHEN m.income >= 0 THEN m.income END AS income,
       date_diff('microsecond', m.joined_ts, m.cutoff_ts) / 86400e6 AS tenure_days,
       coalesce(n_events, 0) AS n_events, coalesce(n_buy, 0) AS n_buy, coalesce(n_return, 0) AS n_return,
       CAST(coalesce(spend, 0) AS DECIMAL(18,2)) AS spend, coalesce(n_products, 0) AS n_products,
       coalesce(n_sessions, 0) AS n_sessions,
       date_diff('microsecond', last_ts, m.cutoff_ts) / 86400e6 AS days_since_last
FROM members m LEFT JOIN agg USING (member_id)
