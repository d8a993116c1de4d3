-- Members sharing the same cleaned country, channel and plan.
WITH m AS (
    SELECT member_id, split,
           CASE WHEN lower(regexp_replace(country, '^\s+|\s+$', '', 'g')) IN ('', '??') THEN NULL
                ELSE lower(regexp_replace(country, '^\s+|\s+$', '', 'g')) END AS country,
           lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')) AS channel, plan
    FROM members
)
SELECT member_id,
       count(*) OVER (PARTITION BY country, channel, plan) AS combo_count,
       count(*) FILTER (WHERE split = 'train') OVER (PARTITION BY country, channel, plan) AS combo_train_count
FROM m
