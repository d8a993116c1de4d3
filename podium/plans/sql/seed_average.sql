-- Mean prediction per member over runs sharing a model and feature set.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, member_id ORDER BY written_ts DESC) AS rn FROM preds
    ) WHERE rn = 1 AND pred IS NOT NULL
)
SELECT r.model, r.feature_set, l.member_id, count(*) AS n_runs, avg(l.pred) AS pred
FROM latest l JOIN runs r USING (run_id)
GROUP BY 1, 2, 3
