WITH last_of_day AS (
    SELECT o_custkey, o_orderdate::DATE AS placed, o_orderkey, o_orderpriority
    FROM orders
    WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY o_custkey, placed ORDER BY o_orderdate DESC, o_orderkey DESC)
),
lines AS (
    SELECT l_shipdate::DATE AS shipped, o_custkey, o_orderkey, o_orderpriority
    FROM lineitem JOIN orders ON o_orderkey = l_orderkey
)
SELECT
    year(l.shipped) AS ship_year, l.o_orderpriority AS own_priority,
    c.o_orderpriority AS current_priority, count(*) AS n_lines,
    count(*) FILTER (c.o_orderkey = l.o_orderkey) AS n_same_order,
    count(*) FILTER (c.o_orderkey IS NULL) AS n_no_current
FROM lines l ASOF LEFT JOIN last_of_day c ON c.o_custkey = l.o_custkey AND l.shipped >= c.placed
GROUP BY ALL
