-- One blended probability per test member; the train target mean when no run predicts it.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, member_id ORDER BY written_ts DESC) AS rn FROM preds
    ) WHERE rn = 1 AND pred IS NOT NULL
), mp AS (SELECT member_id, avg(pred) AS m FROM latest GROUP BY member_id)
SELECT t.member_id, CAST(coalesce(mp.m, (SELECT avg(target) FROM members WHERE split = 'train')) AS DOUBLE) AS target
FROM members t LEFT JOIN mp USING (member_id)
WHERE t.split = 'test'
