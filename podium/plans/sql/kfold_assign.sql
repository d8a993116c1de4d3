-- Id-based fold of every train member.
SELECT member_id, CAST(('0x' || substr(md5(CAST(member_id AS VARCHAR)), 1, 8))::UBIGINT % 5 AS INTEGER) AS fold
FROM members WHERE split = 'train'
