-- Equal-weight mean of the runs' latest predictions per member.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, member_id ORDER BY written_ts DESC) AS rn FROM preds
    ) WHERE rn = 1
), lp AS (
    SELECT l.run_id, l.member_id, l.pred, m.split FROM latest l JOIN members m USING (member_id)
    WHERE l.pred IS NOT NULL
)
SELECT member_id, split, count(*) AS n_runs, avg(pred) AS blend FROM lp GROUP BY member_id, split
