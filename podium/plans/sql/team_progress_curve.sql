-- Each team's best public score so far at the end of every day of the contest.
WITH f AS (
    SELECT team_id, min(CAST(submitted_ts AS DATE)) AS first_day FROM submissions
    WHERE status = 'complete' AND public_score IS NOT NULL GROUP BY team_id
), g AS (
    SELECT f.team_id, CAST(d.day AS DATE) AS day
    FROM f, LATERAL (SELECT unnest(generate_series(f.first_day, DATE '2026-06-30', INTERVAL 1 DAY)) AS day) d
)
SELECT g.team_id, g.day,
       (SELECT max(public_score) FROM submissions s WHERE s.team_id = g.team_id AND s.status = 'complete'
          AND s.public_score IS NOT NULL AND s.submitted_ts < g.day + INTERVAL 1 DAY) AS best_so_far,
       (SELECT count(*) FROM submissions s WHERE s.team_id = g.team_id
          AND s.submitted_ts < g.day + INTERVAL 1 DAY) AS n_subs_so_far
FROM g
