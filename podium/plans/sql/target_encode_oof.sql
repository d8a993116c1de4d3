-- Out-of-fold smoothed target mean of the cleaned country (smoothing 20).
WITH m AS (
    SELECT member_id, split, target,
           CASE WHEN split = 'train'
                THEN CAST(('0x' || substr(md5(CAST(member_id AS VARCHAR)), 1, 8))::UBIGINT % 5 AS INTEGER) END AS fold,
           CASE WHEN lower(regexp_replace(country, '^\s+|\s+$', '', 'g')) IN ('', '??') THEN NULL
                ELSE lower(regexp_replace(country, '^\s+|\s+$', '', 'g')) END AS country
    FROM members
), c AS (SELECT * FROM m WHERE split = 'train' AND target IS NOT NULL)
SELECT m.member_id, m.split, m.fold, m.country,
       ((SELECT coalesce(sum(target), 0) FROM c WHERE c.country IS NOT DISTINCT FROM m.country
                                             AND (m.fold IS NULL OR c.fold <> m.fold))
        + 20 * (SELECT avg(target) FROM c WHERE m.fold IS NULL OR c.fold <> m.fold))
       / ((SELECT count(*) FROM c WHERE c.country IS NOT DISTINCT FROM m.country
                                  AND (m.fold IS NULL OR c.fold <> m.fold)) + 20) AS te
FROM m
