-- One row for each version and day on which it was valid.
SELECT region, user_id, version, start_date + unnest(range(n_days))::INTEGER AS date
FROM {{validity_intervals}}
