-- The run date once the feed is applied.
SELECT DATE '2022-01-31'
