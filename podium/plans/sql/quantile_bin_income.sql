-- Equal-frequency income deciles over all members.
WITH m AS (SELECT member_id, CASE WHEN income >= 0 THEN income END AS income FROM members),
v AS (SELECT income FROM m WHERE income IS NOT NULL)
SELECT member_id,
       CASE WHEN income IS NOT NULL THEN CAST(floor(10 * (SELECT count(*) FROM v WHERE v.income < m.income)
                                                    / (SELECT count(*) FROM v)) AS INTEGER) END AS income_bin
FROM m
