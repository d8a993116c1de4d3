-- Income, age and channel filled with train medians and mode, with flags.
WITH m AS (
    SELECT member_id, split,
           CASE WHEN income >= 0 THEN income END AS income,
           CASE WHEN birth_year BETWEEN 1901 AND 2015 THEN CAST(2026 - birth_year AS DOUBLE) END AS age,
           lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')) AS channel
    FROM members
), f AS (
    SELECT (SELECT median(income) FROM m WHERE split = 'train') AS fi,
           (SELECT median(age) FROM m WHERE split = 'train') AS fa,
           (SELECT channel FROM m WHERE split = 'train' AND channel IS NOT NULL
            GROUP BY channel ORDER BY count(*) DESC, channel LIMIT 1) AS fc
)
SELECT member_id,
       coalesce(income, fi) AS income,
       coalesce(age, fa) AS age,
       coalesce(channel, fc) AS channel,
       CAST(income IS NULL AS INTEGER) AS income_missing,
       CAST(age IS NULL AS INTEGER) AS age_missing,
       CAST(channel IS NULL AS INTEGER) AS channel_missing
FROM m, f
