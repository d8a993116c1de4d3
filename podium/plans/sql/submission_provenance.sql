-- Per submission of a run: its test predictions at that time against the final ones.
WITH test AS (
    SELECT member_id FROM members WHERE split = 'test'
), uploads AS (
    SELECT DISTINCT ON (run_id, member_id, written_ts) run_id, member_id, written_ts, pred FROM preds JOIN test USING (member_id)
), final AS (
    SELECT run_id, member_id, arg_max(coalesce(pred, -1), written_ts) AS pred FROM uploads GROUP BY ALL
), asked AS (
    SELECT * FROM submissions WHERE run_id IS NOT NULL
), known AS (
    SELECT s.sub_id, u.member_id, arg_max(coalesce(u.pred, -1), u.written_ts) AS pred, max(u.written_ts) AS written_ts
    FROM asked s JOIN uploads u ON u.run_id = s.run_id AND u.written_ts <= s.submitted_ts GROUP BY ALL
), counts AS (
    SELECT s.sub_id, count(*) FILTER (k.pred >= 0) AS n_preds, max(k.written_ts) AS last_written_ts,
           count(*) FILTER (f.member_id IS NOT NULL AND coalesce(k.pred, -1) <> f.pred) AS n_changed
    FROM asked s LEFT JOIN final f ON f.run_id = s.run_id LEFT JOIN known k ON k.sub_id = s.sub_id AND k.member_id = f.member_id
    GROUP BY ALL
)
SELECT s.sub_id, s.team_id, s.run_id, s.submitted_ts, c.last_written_ts, c.n_preds,
       c.n_preds / nullif((SELECT count(*) FROM test), 0) AS coverage, c.n_changed, c.n_preds > 0 AND c.n_changed = 0 AS reproducible
FROM asked s JOIN counts c USING (sub_id)
