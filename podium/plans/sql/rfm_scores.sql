-- Recency, frequency and monetary value of buys before the cutoff, with quintile scores.
WITH ev AS (
    SELECT event_id, member_id, event_ts, arrival_ts, product_id, qty, amount, session_id,
           CASE WHEN lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) IN ('view', 'cart', 'buy', 'return', 'login')
                THEN lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) END AS action
    FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival_ts) AS rn FROM activity)
    WHERE rn = 1
), evc AS (
    SELECT ev.*, m.cutoff_ts FROM ev JOIN members m USING (member_id)
    WHERE ev.action IS NOT NULL AND ev.event_ts < m.cutoff_ts
)
, r AS (
    SELECT member_id, date_diff('microsecond', max(event_ts), any_value(cutoff_ts)) / 86400e6 AS recency_days,
           count(*) AS frequency, CAST(coalesce(sum(CAST(amount AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) AS monetary
    FROM evc WHERE action = 'buy' GROUP BY member_id
)
SELECT member_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (SELECT count(*) FROM r r2 WHERE r2.recency_days > r.recency_days) / (SELECT count(*) FROM r)) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (SELECT count(*) FROM r r2 WHERE r2.frequency < r.frequency) / (SELECT count(*) FROM r)) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (SELECT count(*) FROM r r2 WHERE r2.monetary < r.monetary) / (SELECT count(*) FROM r)) AS INTEGER) AS m_score
FROM r
