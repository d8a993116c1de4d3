-- Reliability table per run: ten probability bins.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, member_id ORDER BY written_ts DESC) AS rn FROM preds
    ) WHERE rn = 1
), s AS (
    SELECT l.run_id, l.member_id, l.fold, l.pred, m.target
    FROM latest l JOIN members m USING (member_id)
    WHERE m.split = 'train' AND m.target IS NOT NULL AND l.pred IS NOT NULL
)
SELECT run_id, CAST(least(floor(pred * 10), 9) AS INTEGER) AS bin, count(*) AS n, avg(pred) AS mean_pred,
       avg(target) AS pos_rate
FROM s GROUP BY 1, 2
