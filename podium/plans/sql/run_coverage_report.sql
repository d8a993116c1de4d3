-- Per run: coverage of train and test members, nulls, superseded uploads, copies and folds.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, member_id ORDER BY written_ts DESC) AS rn FROM preds
    ) WHERE rn = 1
), cov AS (
    SELECT l.run_id,
           count(*) FILTER (WHERE l.pred IS NOT NULL AND m.split = 'train') AS n_tr,
           count(*) FILTER (WHERE l.pred IS NOT NULL AND m.split = 'test') AS n_te,
           count(*) FILTER (WHERE l.pred IS NULL) AS n_null
    FROM latest l LEFT JOIN members m USING (member_id) GROUP BY l.run_id
), raw AS (
    SELECT run_id, count(*) AS n_rows, count(DISTINCT fold) AS n_folds_seen FROM preds GROUP BY run_id
), dis AS (
    SELECT run_id, count(*) AS n_dis FROM (SELECT DISTINCT * FROM preds) GROUP BY run_id
), pr AS (
    SELECT run_id, count(*) AS n_pairs, count(DISTINCT member_id) AS n_mem
    FROM (SELECT DISTINCT run_id, member_id, written_ts FROM preds) GROUP BY run_id
), sz AS (
    SELECT count(*) FILTER (WHERE split = 'train') AS n_train, count(*) FILTER (WHERE split = 'test') AS n_test FROM members
)
SELECT r.run_id,
       coalesce(CASE WHEN sz.n_train > 0 THEN coalesce(cov.n_tr, 0) / sz.n_train END, 0.0) AS train_coverage,
       coalesce(CASE WHEN sz.n_test > 0 THEN coalesce(cov.n_te, 0) / sz.n_test END, 0.0) AS test_coverage,
       coalesce(cov.n_null, 0) AS n_null,
       coalesce(pr.n_pairs - pr.n_mem, 0) AS n_superseded,
       coalesce(raw.n_rows - dis.n_dis, 0) AS n_copies,
       coalesce(raw.n_folds_seen, 0) AS n_folds_seen
FROM runs r CROSS JOIN sz LEFT JOIN cov USING (run_id) LEFT JOIN raw USING (run_id) LEFT JOIN dis USING (run_id)
     LEFT JOIN pr USING (run_id)
