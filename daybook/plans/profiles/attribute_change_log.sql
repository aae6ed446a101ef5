SELECT
    region, user_id, version, attribute,
    lag(content) OVER (PARTITION BY region, user_id, attribute ORDER BY version) AS old_value,
    content AS new_value, updated_at
FROM {{attribute_values}}
QUALIFY old_value IS DISTINCT FROM new_value
