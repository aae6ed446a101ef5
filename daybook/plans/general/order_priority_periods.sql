WITH spans AS (
    SELECT
        o_custkey, o_orderpriority, o_orderdate::DATE AS placed,
        coalesce(lead(placed) OVER in_order, DATE '2002-01-01') - placed AS n_days,
        first_value(placed) OVER in_order AS first_placed
    FROM orders
    WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
    WINDOW in_order AS (PARTITION BY o_custkey ORDER BY o_orderdate, o_orderkey)
),
days AS (SELECT *, placed + unnest(range(n_days))::INTEGER AS date FROM spans)
SELECT
    o_custkey, (year(date) - 1995) * 4 + quarter(date) AS period_no, o_orderpriority,
    date_trunc('quarter', date)::DATE AS period_start,
    if(year(first_placed) >= 1995, 1 + date_diff('quarter', first_placed, date), NULL)
        AS relative_period,
    count(*) AS n_days
FROM days
WHERE year(date) BETWEEN 1995 AND 2001
GROUP BY ALL
