-- Five folds with equal class shares: per class, members in hash order dealt round-robin.
SELECT member_id, target, CAST((row_number() OVER (PARTITION BY target ORDER BY h, member_id) - 1) % 5 AS INTEGER) AS fold
FROM (
    SELECT member_id, target, ('0x' || substr(md5(CAST(member_id AS VARCHAR)), 1, 8))::UBIGINT AS h
    FROM members WHERE split = 'train' AND target IS NOT NULL
)
