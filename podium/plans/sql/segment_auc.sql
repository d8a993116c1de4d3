-- Held-out AUC per run and cleaned member country.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, member_id ORDER BY written_ts DESC) AS rn FROM preds
    ) WHERE rn = 1
), s AS (
    SELECT l.run_id, l.member_id, l.fold, l.pred, m.target,
           CASE WHEN lower(regexp_replace(m.country, '^\s+|\s+$', '', 'g')) IN ('', '??') THEN NULL
                ELSE lower(regexp_replace(m.country, '^\s+|\s+$', '', 'g')) END AS country
    FROM latest l JOIN members m USING (member_id)
    WHERE m.split = 'train' AND m.target IS NOT NULL AND l.pred IS NOT NULL
), h AS (
    SELECT run_id, country, pred, count(*) FILTER (WHERE target = 1) AS n_pos, count(*) FILTER (WHERE target = 0) AS n_neg
    FROM s GROUP BY run_id, country, pred
), pairs AS (
    SELECT run_id, country, sum(p.n_pos * (SELECT coalesce(sum(q.n_neg), 0) FROM h q WHERE q.run_id = p.run_id AND q.country IS NOT DISTINCT FROM p.country AND q.pred < p.pred)
                 + 0.5 * p.n_pos * p.n_neg) AS mw,
           sum(p.n_pos) AS n_pos, sum(p.n_neg) AS n_neg
    FROM h p GROUP BY run_id, country
)
SELECT run_id, country, CAST(n_pos + n_neg AS BIGINT) AS n, CAST(n_pos AS BIGINT) AS n_pos, mw / (n_pos * n_neg) AS auc
FROM pairs WHERE n_pos > 0 AND n_neg > 0
