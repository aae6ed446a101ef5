-- An expression: the EU status for a row's user_semester and profession.
coalesce(
    -- The phases of the personal semesters 0 to 13.
    ['pre_cycle', 'VK', 'VK', 'VK', 'M1', 'K', 'K', 'K', 'K', 'K', 'M2',
     'PJ-M3-A05', 'PJ-M3-A05', 'PJ-M3-A05'][if(user_semester < 0, 0, user_semester) + 1],
    if(profession = 'physician', 'A-label', if(user_semester IS NULL, 'Unknown DE', 'A'))
)
