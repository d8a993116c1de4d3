-- Test members with a confident blend, and their pseudo-label.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, member_id ORDER BY written_ts DESC) AS rn FROM preds
    ) WHERE rn = 1
), lp AS (
    SELECT l.run_id, l.member_id, l.pred, m.split FROM latest l JOIN members m USING (member_id)
    WHERE l.pred IS NOT NULL
)
, b AS (SELECT member_id, avg(pred) AS blend FROM lp WHERE split = 'test' GROUP BY member_id)
SELECT member_id, blend, CASE WHEN blend >= 0.6 THEN 1 ELSE 0 END AS pseudo_target
FROM b WHERE blend >= 0.6 OR blend <= 0.1
