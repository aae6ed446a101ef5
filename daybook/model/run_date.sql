-- The day that stands in for today.
SELECT DATE '2021-12-31'
