WITH old_rows AS {{profile_daily}}, new_rows AS {{profile_daily after feed}}
FROM {{changed_users}}
