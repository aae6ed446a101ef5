-- One row for each version and attribute, with the value as text and whether it is filled in.
WITH as_text AS (
    SELECT
        region, user_id, version, created_at, updated_at,
        COLUMNS(* EXCLUDE (region, user_id, version, created_at, updated_at))::VARCHAR
    FROM {{version_log}}
)
SELECT *, coalesce(content <> if(
    attribute IN ('profession', 'profession_country_id', 'stage', 'occupation_text'), '', '-1'
), false) AS is_filled
FROM as_text
UNPIVOT INCLUDE NULLS (content FOR attribute IN (
    profession, exam_id, preclinical_exam_id, graduation_year, profession_country_id,
    aspired_speciality_id, occupation_id, study_objective_id, stage, occupation_text
))
