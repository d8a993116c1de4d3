-- Per run, the threshold with the best F1 (ties to the larger threshold).
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, member_id ORDER BY written_ts DESC) AS rn FROM preds
    ) WHERE rn = 1
), s AS (
    SELECT l.run_id, l.member_id, l.fold, l.pred, m.target
    FROM latest l JOIN members m USING (member_id)
    WHERE m.split = 'train' AND m.target IS NOT NULL AND l.pred IS NOT NULL
)
, t AS (
    SELECT DISTINCT run_id, pred AS threshold FROM s
), m AS (
    SELECT t.run_id, t.threshold,
           count(*) FILTER (WHERE s.pred >= t.threshold AND s.target = 1) AS tp,
           count(*) FILTER (WHERE s.pred >= t.threshold AND s.target = 0) AS fp,
           count(*) FILTER (WHERE s.pred < t.threshold AND s.target = 1) AS fn
    FROM t JOIN s USING (run_id) GROUP BY t.run_id, t.threshold
), f AS (
    SELECT run_id, threshold, 2 * tp / (2 * tp + fp + fn) AS f1,
           CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision, tp / (tp + fn) AS recall
    FROM m WHERE tp + fn > 0
)
SELECT run_id, threshold, f1, precision, recall FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC, threshold DESC) AS r FROM f
) WHERE r = 1
