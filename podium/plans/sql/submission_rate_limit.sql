-- Submissions beyond five per team and calendar day.
SELECT sub_id, team_id, day, position FROM (
    SELECT sub_id, team_id, CAST(submitted_ts AS DATE) AS day,
           CAST(row_number() OVER (PARTITION BY team_id, CAST(submitted_ts AS DATE)
                                   ORDER BY submitted_ts, sub_id) AS INTEGER) AS position
    FROM submissions
) WHERE position > 5
