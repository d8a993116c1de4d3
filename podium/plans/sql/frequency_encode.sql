-- Count and share of each member's cleaned country, channel and plan.
WITH m AS (
    SELECT member_id,
           CASE WHEN lower(regexp_replace(country, '^\s+|\s+$', '', 'g')) IN ('', '??') THEN NULL
                ELSE lower(regexp_replace(country, '^\s+|\s+$', '', 'g')) END AS country,
           lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')) AS channel, plan
    FROM members
), n AS (SELECT count(*) AS n FROM m)
SELECT member_id,
       count(*) OVER (PARTITION BY country) AS country_count,
       count(*) OVER (PARTITION BY country) / n.n AS country_freq,
       count(*) OVER (PARTITION BY channel) AS channel_count,
       count(*) OVER (PARTITION BY channel) / n.n AS channel_freq,
       count(*) OVER (PARTITION BY plan) AS plan_count,
       count(*) OVER (PARTITION BY plan) / n.n AS plan_freq
FROM m, n
