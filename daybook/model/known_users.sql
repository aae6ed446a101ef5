-- The users whom the profile tables cover.
SELECT DISTINCT region, id AS user_id FROM user_accounts WHERE id NOT IN (23560, 107297, 125100)
