SELECT 'profile_daily' AS table_name, * FROM (
    WITH old_rows AS {{profile_daily earlier}}, new_rows AS {{profile_daily}}
    FROM {{changed_users}}
)
UNION ALL
SELECT 'profile_daily_inferred' AS table_name, * FROM (
    WITH old_rows AS {{profile_daily_inferred earlier}}, new_rows AS {{profile_daily_inferred}}
    FROM {{changed_users}}
)
UNION ALL
SELECT 'status_daily' AS table_name, * FROM (
    WITH old_rows AS {{status_daily earlier}}, new_rows AS {{status_daily}}
    FROM {{changed_users}}
)
UNION ALL
SELECT 'status_daily_inferred' AS table_name, * FROM (
    WITH old_rows AS {{status_daily_inferred earlier}}, new_rows AS {{status_daily_inferred}}
    FROM {{changed_users}}
)
