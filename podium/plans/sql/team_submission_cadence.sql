-- Gaps between each team's submissions, and its days at the limit of five.
WITH g AS (
    SELECT team_id, date_diff('microsecond', lag(submitted_ts) OVER (PARTITION BY team_id ORDER BY submitted_ts), submitted_ts) / 3600000000.0 AS gap
    FROM submissions
), d AS (
    SELECT team_id, CAST(submitted_ts AS DATE) AS day, count(*) AS n FROM submissions GROUP BY 1, 2
), t AS (
    SELECT team_id, CAST(sum(n) AS BIGINT) AS n_subs, count(*) AS n_days, count(*) FILTER (WHERE n >= 5) AS n_limit_days FROM d GROUP BY 1
)
SELECT t.team_id, n_subs, avg(gap) AS mean_gap_h, median(gap) AS median_gap_h, max(gap) AS max_gap_h, n_days, n_limit_days,
       n_limit_days / n_days AS limit_share
FROM t JOIN g USING (team_id) GROUP BY ALL
