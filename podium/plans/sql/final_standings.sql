-- Private leaderboard from selected submissions, or the two best public ones.
WITH cc AS (
    SELECT * FROM submissions WHERE status = 'complete' AND public_score IS NOT NULL AND private_score IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY public_score DESC, submitted_ts, sub_id) AS pr,
           count(*) FILTER (WHERE selected) OVER (PARTITION BY team_id) AS n_sel
    FROM cc
), cand AS (
    SELECT * FROM ranked WHERE (n_sel > 0 AND selected) OR (n_sel = 0 AND pr <= 2)
), fin AS (
    SELECT team_id, CAST(count(*) OVER (PARTITION BY team_id) AS INTEGER) AS n_candidates, sub_id AS final_sub_id,
           private_score, submitted_ts,
           row_number() OVER (PARTITION BY team_id ORDER BY private_score DESC, submitted_ts, sub_id) AS r
    FROM cand
), priv AS (
    SELECT team_id, n_candidates, final_sub_id, private_score,
           CAST(row_number() OVER (ORDER BY private_score DESC, submitted_ts, final_sub_id) AS INTEGER) AS private_rank
    FROM fin WHERE r = 1
)
SELECT * FROM priv
