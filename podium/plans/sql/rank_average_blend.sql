-- Mean normalised rank of a member's predictions across runs.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, member_id ORDER BY written_ts DESC) AS rn FROM preds
    ) WHERE rn = 1
), lp AS (
    SELECT l.run_id, l.member_id, l.pred, m.split FROM latest l JOIN members m USING (member_id)
    WHERE l.pred IS NOT NULL
)
, r AS (
    SELECT member_id, split,
           CASE WHEN count(*) OVER (PARTITION BY run_id, split) = 1 THEN 0.5
                ELSE (rank() OVER (PARTITION BY run_id, split ORDER BY pred)
                      + (count(*) OVER (PARTITION BY run_id, split, pred) - 1) / 2.0 - 1)
                     / (count(*) OVER (PARTITION BY run_id, split) - 1) END AS pr
    FROM lp
)
SELECT member_id, split, count(*) AS n_runs, avg(pr) AS blend FROM r GROUP BY member_id, split
