-- The 61 complete semesters.
SELECT
    n AS semester,
    (DATE '2000-04-20' + to_months(6 * (n::INTEGER - 1)))::DATE AS semester_start,
    (DATE '2000-04-19' + to_months(6 * n::INTEGER))::DATE AS semester_end
FROM range(1, 62) numbers(n)
