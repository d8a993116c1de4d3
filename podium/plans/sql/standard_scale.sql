-- Income and age standardised with train mean and sample standard deviation.
WITH m AS (
    SELECT member_id, split, CASE WHEN income >= 0 THEN income END AS income,
           CASE WHEN birth_year BETWEEN 1901 AND 2015 THEN CAST(2026 - birth_year AS DOUBLE) END AS age
    FROM members
), s AS (
    SELECT avg(income) AS mi, stddev_samp(income) AS si, avg(age) AS ma, stddev_samp(age) AS sa
    FROM m WHERE split = 'train'
)
SELECT member_id, CASE WHEN si > 0 THEN (income - mi) / si END AS income_z,
       CASE WHEN sa > 0 THEN (age - ma) / sa END AS age_z
FROM m, s
