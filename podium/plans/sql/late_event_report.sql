-- Lateness of activity rows per event date, copies included.
SELECT CAST(event_ts AS DATE) AS event_date,
       count(*) AS n_rows,
       count(*) FILTER (WHERE lag > 3600) AS n_late,
       count(*) FILTER (WHERE lag < 0) AS n_skewed,
       max(lag) AS max_lag_s,
       count(*) FILTER (WHERE lag > 3600) / count(*) AS p_late
FROM (SELECT event_ts, date_diff('microsecond', event_ts, arrival_ts) / 1e6 AS lag FROM activity)
GROUP BY 1
