-- Nulls, distinct values and numeric range of every member column.
SELECT 'member_id' AS column_name, count(*) AS n_rows, count(*) - count(member_id) AS n_null, count(DISTINCT member_id) AS n_distinct, CAST(min(member_id) AS DOUBLE) AS min_num, CAST(max(member_id) AS DOUBLE) AS max_num FROM members
UNION ALL SELECT 'split', count(*), count(*) - count(split), count(DISTINCT split), NULL, NULL FROM members
UNION ALL SELECT 'household_id', count(*), count(*) - count(household_id), count(DISTINCT household_id), min(household_id), max(household_id) FROM members
UNION ALL SELECT 'joined_ts', count(*), count(*) - count(joined_ts), count(DISTINCT joined_ts), NULL, NULL FROM members
UNION ALL SELECT 'cutoff_ts', count(*), count(*) - count(cutoff_ts), count(DISTINCT cutoff_ts), NULL, NULL FROM members
UNION ALL SELECT 'country', count(*), count(*) - count(country), count(DISTINCT country), NULL, NULL FROM members
UNION ALL SELECT 'channel', count(*), count(*) - count(channel), count(DISTINCT channel), NULL, NULL FROM members
UNION ALL SELECT 'plan', count(*), count(*) - count(plan), count(DISTINCT plan), NULL, NULL FROM members
UNION ALL SELECT 'birth_year', count(*), count(*) - count(birth_year), count(DISTINCT birth_year), min(birth_year), max(birth_year) FROM members
UNION ALL SELECT 'income', count(*), count(*) - count(income), count(DISTINCT income), min(income), max(income) FROM members
UNION ALL SELECT 'target', count(*), count(*) - count(target), count(DISTINCT target), min(target), max(target) FROM members
