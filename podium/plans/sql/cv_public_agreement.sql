-- Per run: cross-validated AUC beside its submissions' best public and private scores.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, member_id ORDER BY written_ts DESC) AS rn FROM preds
    ) WHERE rn = 1
), s AS (
    SELECT l.run_id, l.member_id, l.fold, l.pred, m.target
    FROM latest l JOIN members m USING (member_id)
    WHERE m.split = 'train' AND m.target IS NOT NULL AND l.pred IS NOT NULL
), h AS (
    SELECT run_id, pred, count(*) FILTER (WHERE target = 1) AS n_pos, count(*) FILTER (WHERE target = 0) AS n_neg
    FROM s GROUP BY run_id, pred
), pairs AS (
    SELECT run_id, sum(p.n_pos * (SELECT coalesce(sum(q.n_neg), 0) FROM h q WHERE q.run_id = p.run_id AND q.pred < p.pred)
                 + 0.5 * p.n_pos * p.n_neg) AS mw,
           sum(p.n_pos) AS n_pos, sum(p.n_neg) AS n_neg
    FROM h p GROUP BY run_id
)
, cv AS (SELECT run_id, mw / (n_pos * n_neg) AS cv_auc FROM pairs WHERE n_pos > 0 AND n_neg > 0),
sub AS (
    SELECT run_id, count(*) AS n_subs, max(public_score) AS best_public, max(private_score) AS best_private
    FROM submissions WHERE status = 'complete' AND run_id IS NOT NULL AND public_score IS NOT NULL
    GROUP BY run_id
)
SELECT sub.run_id, cv.cv_auc, sub.n_subs, sub.best_public, sub.best_private
FROM sub LEFT JOIN cv USING (run_id)
