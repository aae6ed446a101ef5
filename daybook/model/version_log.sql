-- Each version of the log once.
SELECT DISTINCT
    region, user_id, version, created_at, updated_at, profession, exam_id, preclinical_exam_id,
    graduation_year, profession_country_id, aspired_speciality_id, occupation_id,
    study_objective_id, stage, occupation_text
FROM profile_versions
