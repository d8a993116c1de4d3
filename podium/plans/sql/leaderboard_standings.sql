-- Public leaderboard: best public score per team and its rank.
WITH c AS (
    SELECT * FROM submissions WHERE status = 'complete' AND public_score IS NOT NULL
), b AS (
    SELECT team_id, public_score AS best_public, sub_id AS best_sub_id, submitted_ts AS best_ts,
           count(*) OVER (PARTITION BY team_id) AS n_complete,
           row_number() OVER (PARTITION BY team_id ORDER BY public_score DESC, submitted_ts, sub_id) AS r
    FROM c
), pub AS (
    SELECT team_id, best_public, best_sub_id, best_ts, n_complete,
           CAST(row_number() OVER (ORDER BY best_public DESC, best_ts, best_sub_id) AS INTEGER) AS public_rank
    FROM b WHERE r = 1
)
SELECT * FROM pub
