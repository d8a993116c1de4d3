-- Typed fields of each event's JSON payload.
WITH ev AS (
    SELECT event_id, payload FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival_ts) AS rn FROM activity
    ) WHERE rn = 1
), v AS (
    SELECT event_id, payload,
           CASE WHEN payload IS NULL THEN NULL
                WHEN json_valid(payload) THEN json_type(payload::JSON) = 'OBJECT'
                ELSE false END AS valid
    FROM ev
)
SELECT event_id, valid,
       CASE WHEN valid AND json_type(payload::JSON, '$.src') = 'VARCHAR' THEN payload::JSON ->> '$.src' END AS src,
       CASE WHEN valid AND json_type(payload::JSON, '$.ab') = 'VARCHAR' THEN payload::JSON ->> '$.ab' END AS ab,
       CASE WHEN valid AND json_type(payload::JSON, '$.lat_ms') IN ('BIGINT', 'UBIGINT')
            THEN CAST(payload::JSON ->> '$.lat_ms' AS BIGINT) END AS lat_ms,
       CASE WHEN valid AND json_type(payload::JSON, '$.tags') = 'ARRAY'
            THEN CAST(json_array_length(payload::JSON, '$.tags') AS INTEGER) END AS n_tags
FROM v
