-- Runs with each feature set against the same model's runs with other sets.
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
), a AS (
    SELECT r.run_id, r.model, r.feature_set, CASE WHEN n_pos > 0 AND n_neg > 0 THEN mw / (n_pos * n_neg) END AS auc
    FROM runs r LEFT JOIN pairs USING (run_id)
), d AS (
    SELECT s.feature_set, s.model, avg(s.auc) - (SELECT avg(o.auc) FROM a o WHERE o.model = s.model AND o.feature_set <> s.feature_set) AS change
    FROM a s GROUP BY s.feature_set, s.model
)
SELECT feature_set, count(auc) AS n_runs, avg(auc) AS mean_auc,
       (SELECT count(change) FROM d WHERE d.feature_set = a.feature_set) AS n_models,
       (SELECT avg(change) FROM d WHERE d.feature_set = a.feature_set) AS auc_change
FROM a GROUP BY feature_set
