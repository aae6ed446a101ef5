-- The users whose account has been deleted.
SELECT region, id AS user_id FROM earlier_user_accounts EXCEPT SELECT region, id FROM user_accounts
