-- Indicators of the known channel and plan values.
WITH m AS (
    SELECT member_id, lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')) AS ch,
           lower(regexp_replace(plan, '^\s+|\s+$', '', 'g')) AS pl FROM members
)
SELECT member_id,
       CAST(coalesce(ch = 'web', false) AS INTEGER) AS ch_web, CAST(coalesce(ch = 'app', false) AS INTEGER) AS ch_app,
       CAST(coalesce(ch = 'store', false) AS INTEGER) AS ch_store, CAST(coalesce(ch = 'partner', false) AS INTEGER) AS ch_partner,
       CAST(coalesce(pl = 'basic', false) AS INTEGER) AS pl_basic, CAST(coalesce(pl = 'plus', false) AS INTEGER) AS pl_plus,
       CAST(coalesce(pl = 'pro', false) AS INTEGER) AS pl_pro
FROM m
