-- The current store: per run and member, the latest upload.
SELECT run_id, member_id, fold, pred, written_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, member_id ORDER BY written_ts DESC) AS rn FROM preds
) WHERE rn = 1
