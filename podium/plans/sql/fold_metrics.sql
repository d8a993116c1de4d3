-- AUC and log loss per run and fold.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, member_id ORDER BY written_ts DESC) AS rn FROM preds
    ) WHERE rn = 1
), s AS (
    SELECT l.run_id, l.member_id, l.fold, l.pred, m.target
    FROM latest l JOIN members m USING (member_id)
    WHERE m.split = 'train' AND m.target IS NOT NULL AND l.pred IS NOT NULL AND l.fold IS NOT NULL
), h AS (
    SELECT run_id, fold, pred, count(*) FILTER (WHERE target = 1) AS n_pos, count(*) FILTER (WHERE target = 0) AS n_neg
    FROM s GROUP BY run_id, fold, pred
), pairs AS (
    SELECT run_id, fold, sum(p.n_pos * (SELECT coalesce(sum(q.n_neg), 0) FROM h q WHERE q.run_id = p.run_id AND q.fold = p.fold AND q.pred < p.pred)
                 + 0.5 * p.n_pos * p.n_neg) AS mw,
           sum(p.n_pos) AS n_pos, sum(p.n_neg) AS n_neg
    FROM h p GROUP BY run_id, fold
)
, ll AS (
    SELECT run_id, fold, avg(-(target * ln(greatest(least(pred, 1 - 1e-15), 1e-15))
                            + (1 - target) * ln(1 - greatest(least(pred, 1 - 1e-15), 1e-15)))) AS logloss
    FROM s GROUP BY run_id, fold
)
SELECT run_id, fold, CAST(n_pos + n_neg AS BIGINT) AS n, CAST(n_pos AS BIGINT) AS n_pos,
       CASE WHEN n_pos > 0 AND n_neg > 0 THEN mw / (n_pos * n_neg) END AS auc, logloss
FROM pairs JOIN ll USING (run_id, fold)
