-- Cleaned member categories with countries under 1% of members folded into 'other'.
WITH m AS (
    SELECT member_id,
           CASE WHEN lower(regexp_replace(country, '^\s+|\s+$', '', 'g')) IN ('', '??') THEN NULL
                ELSE lower(regexp_replace(country, '^\s+|\s+$', '', 'g')) END AS country,
           lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')) AS channel,
           lower(regexp_replace(plan, '^\s+|\s+$', '', 'g')) AS plan
    FROM members
), c AS (
    SELECT country, count(*) AS n FROM m WHERE country IS NOT NULL GROUP BY 1
)
SELECT m.member_id,
       CASE WHEN c.n < 0.01 * (SELECT count(*) FROM members) THEN 'other' ELSE m.country END AS country,
       m.channel, m.plan
FROM m LEFT JOIN c ON m.country = c.country
