-- The daily statuses, each with its version and the occupation name that its semester implies.
WITH days AS {{study_days}}
SELECT *, CASE WHEN status = 'A' THEN
    if(user_semester >= 24, 'specialist', 'doctor t' || greatest(user_semester // 2 - 7, 1))
    END AS implied_name
FROM {{statuses_of_days}}
