-- The versions of known users with their lookup labels.
SELECT
    v.region || '_' || v.user_id AS user_guid, v.*, s.name AS speciality, s.speciality_group,
    o.name AS occupation_name, o.label AS occupation_label, g.label AS study_objective
FROM {{version_log}} v
JOIN {{known_users}} k ON k.region = v.region AND k.user_id = v.user_id
LEFT JOIN specialities s ON s.region = v.region AND s.id = v.aspired_speciality_id
LEFT JOIN occupations o ON o.region = v.region AND o.id = v.occupation_id
LEFT JOIN study_objectives g ON g.region = v.region AND g.id = v.study_objective_id
