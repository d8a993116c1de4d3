-- Size and target rate of each id-based fold.
SELECT fold, count(*) AS n_members, count(target) AS n_labelled,
       count(*) FILTER (WHERE target = 1) AS n_positive,
       CASE WHEN count(target) > 0 THEN count(*) FILTER (WHERE target = 1) / count(target) END AS target_rate
FROM (
    SELECT CAST(('0x' || substr(md5(CAST(member_id AS VARCHAR)), 1, 8))::UBIGINT % 5 AS INTEGER) AS fold, target
    FROM members WHERE split = 'train'
) GROUP BY fold
