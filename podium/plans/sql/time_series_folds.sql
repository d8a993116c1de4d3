-- Expanding-window folds on the cutoff with a seven-day gap.
WITH f(fold, s, e) AS (VALUES
    (0, TIMESTAMP '2026-04-01', TIMESTAMP '2026-04-16'),
    (1, TIMESTAMP '2026-04-16', TIMESTAMP '2026-05-01'),
    (2, TIMESTAMP '2026-05-01', TIMESTAMP '2026-05-16'),
    (3, TIMESTAMP '2026-05-16', TIMESTAMP '2026-06-01'))
SELECT fold, member_id, role FROM (
    SELECT f.fold, m.member_id,
           CASE WHEN m.cutoff_ts >= f.s AND m.cutoff_ts < f.e THEN 'valid'
                WHEN m.cutoff_ts < f.s - INTERVAL 7 DAY THEN 'train' END AS role
    FROM members m, f WHERE m.split = 'train'
) WHERE role IS NOT NULL
