SELECT 'restate' AS phase, * FROM (
    WITH old_rows AS {{profile_daily_inferred}}, new_rows AS {{restated_profile_days}}
    FROM {{changed_users}}
)
UNION ALL
SELECT 'refresh' AS phase, * FROM (
    WITH old_rows AS {{restated_profile_days}}, new_rows AS {{restated_profile_days after feed}}
    FROM {{changed_users}}
)
