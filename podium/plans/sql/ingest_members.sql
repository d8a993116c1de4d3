-- Members that pass the table's rules, with standardised attributes.
SELECT member_id, split, household_id, joined_ts, cutoff_ts,
       CASE WHEN lower(regexp_replace(country, '^\s+|\s+$', '', 'g')) IN ('', '??') THEN NULL
            ELSE lower(regexp_replace(country, '^\s+|\s+$', '', 'g')) END AS country,
       lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')) AS channel, plan,
       CASE WHEN birth_year BETWEEN 1901 AND 2015 THEN birth_year END AS birth_year,
       CASE WHEN income >= 0 THEN income END AS income, target
FROM members
WHERE split IN ('train', 'test')
  AND NOT (split = 'train' AND (target IS NULL OR target NOT IN (0, 1)))
  AND NOT (split = 'test' AND target IS NOT NULL)
  AND NOT (joined_ts > cutoff_ts)
