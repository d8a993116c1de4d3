-- Confusion counts and threshold metrics at 0.5, with log loss, per run.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, member_id ORDER BY written_ts DESC) AS rn FROM preds
    ) WHERE rn = 1
), s AS (
    SELECT l.run_id, l.member_id, l.fold, l.pred, m.target
    FROM latest l JOIN members m USING (member_id)
    WHERE m.split = 'train' AND m.target IS NOT NULL AND l.pred IS NOT NULL
)
, c AS (
    SELECT run_id,
           count(*) FILTER (WHERE pred >= 0.5 AND target = 1) AS tp, count(*) FILTER (WHERE pred >= 0.5 AND target = 0) AS fp,
           count(*) FILTER (WHERE pred < 0.5 AND target = 0) AS tn, count(*) FILTER (WHERE pred < 0.5 AND target = 1) AS fn,
           count(*) AS n,
           avg(-(target * ln(greatest(least(pred, 1 - 1e-15), 1e-15))
                 + (1 - target) * ln(1 - greatest(least(pred, 1 - 1e-15), 1e-15)))) AS logloss
    FROM s GROUP BY run_id
)
SELECT run_id, tp, fp, tn, fn,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) END AS f1,
       tp_tn / n AS accuracy, logloss
FROM (SELECT *, tp + tn AS tp_tn FROM c)
