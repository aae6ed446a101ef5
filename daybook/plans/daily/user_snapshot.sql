WITH profile AS (
    SELECT *
    FROM {{resolved_days}} JOIN {{labelled_versions}} USING (region, user_id, version)
    WHERE date = DATE '2021-06-30'
),
study AS (SELECT * FROM {{resolved_status_days}} WHERE date = DATE '2021-06-30')
SELECT
    region || '_' || user_id AS user_guid, region, user_id, p.version AS profile_version,
    p.study_objective, p.stage, p.profession, p.speciality, p.occupation_name,
    s.version AS status_version, s.status, s.user_semester
FROM profile p FULL JOIN study s USING (region, user_id)
