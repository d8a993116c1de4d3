-- Frequency-ordered integer codes of cleaned country and channel; -1 for null.
WITH m AS (
    SELECT member_id,
           CASE WHEN lower(regexp_replace(country, '^\s+|\s+$', '', 'g')) IN ('', '??') THEN NULL
                ELSE lower(regexp_replace(country, '^\s+|\s+$', '', 'g')) END AS country,
           lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')) AS channel
    FROM members
), cc AS (
    SELECT country, CAST(row_number() OVER (ORDER BY count(*) DESC, country) - 1 AS INTEGER) AS code
    FROM m WHERE country IS NOT NULL GROUP BY country
), ch AS (
    SELECT channel, CAST(row_number() OVER (ORDER BY count(*) DESC, channel) - 1 AS INTEGER) AS code
    FROM m WHERE channel IS NOT NULL GROUP BY channel
)
SELECT m.member_id, coalesce(cc.code, -1) AS country_code, coalesce(ch.code, -1) AS channel_code
FROM m LEFT JOIN cc ON m.country = cc.country LEFT JOIN ch ON m.channel = ch.channel
