SELECT
    user_guid, region, user_id, version, updated_at, profession, speciality, speciality_group,
    occupation_name, occupation_label, study_objective
FROM {{labelled_versions}}
