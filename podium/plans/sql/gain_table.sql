-- Decile gain and lift per run, highest scores first.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, member_id ORDER BY written_ts DESC) AS rn FROM preds
    ) WHERE rn = 1
), s AS (
    SELECT l.run_id, l.member_id, l.fold, l.pred, m.target
    FROM latest l JOIN members m USING (member_id)
    WHERE m.split = 'train' AND m.target IS NOT NULL AND l.pred IS NOT NULL
)
, r AS (
    SELECT run_id, target, row_number() OVER (PARTITION BY run_id ORDER BY pred DESC, member_id) AS k,
           count(*) OVER (PARTITION BY run_id) AS n_all, sum(target) OVER (PARTITION BY run_id) AS p_all
    FROM s
), d AS (
    SELECT run_id, CAST(1 + floor(10 * (k - 1) / n_all) AS INTEGER) AS decile, any_value(n_all) AS n_all,
           any_value(p_all) AS p_all, count(*) AS n, CAST(sum(target) AS BIGINT) AS n_pos
    FROM r GROUP BY 1, 2
)
SELECT run_id, decile, n, n_pos, n_pos / n AS pos_rate,
       CASE WHEN p_all > 0 THEN sum(n_pos) OVER (PARTITION BY run_id ORDER BY decile) / p_all END AS cum_gain,
       CASE WHEN p_all > 0 THEN (n_pos / n) / (p_all / n_all) END AS lift
FROM d
