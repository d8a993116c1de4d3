-- Households on both sides of the split, and how many folds their train members span.
SELECT household_id,
       count(*) FILTER (WHERE split = 'train') AS n_train,
       count(*) FILTER (WHERE split = 'test') AS n_test,
       count(DISTINCT CASE WHEN split = 'train'
             THEN ('0x' || substr(md5(CAST(member_id AS VARCHAR)), 1, 8))::UBIGINT % 5 END) AS n_train_folds
FROM members WHERE household_id IS NOT NULL
GROUP BY household_id
HAVING count(*) FILTER (WHERE split = 'train') > 0 AND count(*) FILTER (WHERE split = 'test') > 0
