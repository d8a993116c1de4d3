WITH first AS (
  SELECT * FROM activity QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_ts) = 1
), days AS (
  SELECT DISTINCT member_id, category, CAST(event_ts AS DATE) AS day
  FROM first JOIN products USING (product_id)
  WHERE lower(trim(action, E' \t\n\x0b\f\r')) = 'buy' AND member_id IS NOT NULL
), following AS (
  SELECT category, day, lead(day) OVER (PARTITION BY member_id, category ORDER BY day) AS next FROM days
), waits AS (
  SELECT category, date_diff('day', day, coalesce(next, DATE '2026-06-30')) AS wait, next IS NOT NULL AS repeated FROM following
), steps AS (
  SELECT category, wait AS t, count(*) AS n_repeat FROM waits WHERE repeated GROUP BY ALL
), risk AS (
  SELECT s.category, s.t, count(*) AS n_at_risk, any_value(s.n_repeat) AS n_repeat
  FROM steps s JOIN waits w ON w.category = s.category AND w.wait >= s.t GROUP BY s.category, s.t
)
SELECT category, CAST(t AS INTEGER) AS t, n_at_risk, n_repeat,
       1 - product(1 - n_repeat / n_at_risk) OVER (PARTITION BY category ORDER BY t) AS p_repeat
FROM risk
