-- Folds by household (or the member alone when it has none).
SELECT member_id, group_key, CAST(('0x' || substr(md5(group_key), 1, 8))::UBIGINT % 5 AS INTEGER) AS fold
FROM (
    SELECT member_id,
           CASE WHEN household_id IS NOT NULL THEN 'h' || CAST(household_id AS VARCHAR)
                ELSE 'm' || CAST(member_id AS VARCHAR) END AS group_key
    FROM members WHERE split = 'train'
)
