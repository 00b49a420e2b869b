count(*) AS row_count,
count(*) FILTER (dq_reason = 'missing_keys') AS missing_keys,
count(*) FILTER (dq_reason = 'invalid_measures') AS invalid_measures,
count(*) FILTER (dq_reason = 'invalid_enums') AS invalid_enums,
count(*) FILTER (is_valid IS NULL) AS null_enum,
count(*) FILTER (is_valid) AS valid_rows
