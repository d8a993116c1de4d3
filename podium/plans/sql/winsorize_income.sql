-- Income clipped to the lower 1% and 99% points of train income.
WITH m AS (
    SELECT member_id, split, CASE WHEN income >= 0 THEN income END AS income FROM members
), t AS (
    SELECT income, count(*) OVER (ORDER BY income RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le,
           count(*) OVER () AS n
    FROM m WHERE split = 'train' AND income IS NOT NULL
), b AS (
    SELECT min(income) FILTER (WHERE le * 100 >= n) AS lo, min(income) FILTER (WHERE le * 100 >= 99 * n) AS hi FROM t
)
SELECT member_id, CASE WHEN income IS NOT NULL THEN least(greatest(income, lo), hi) END AS income_w, lo, hi
FROM m, b
