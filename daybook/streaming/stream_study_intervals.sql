SELECT * FROM {{study_intervals after feed}}
