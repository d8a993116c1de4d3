-- Per customer: orders and spend before 2000-01-01, and any order in the following six months.
WITH o AS (
    SELECT o_custkey,
           count(*) FILTER (WHERE o_orderdate < TIMESTAMP '2000-01-01') AS n_orders,
           sum(CAST(o_totalprice AS DECIMAL(18,2))) FILTER (WHERE o_orderdate < TIMESTAMP '2000-01-01') AS spend,
           max(CASE WHEN o_orderdate >= TIMESTAMP '2000-01-01' AND o_orderdate < TIMESTAMP '2000-07-01' THEN 1 ELSE 0 END) AS target
    FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL GROUP BY o_custkey
)
SELECT c.c_custkey, c.c_mktsegment, coalesce(o.n_orders, 0) AS n_orders,
       CAST(coalesce(o.spend, 0) AS DECIMAL(18,2)) AS spend, CAST(coalesce(o.target, 0) AS INTEGER) AS target
FROM customer c LEFT JOIN o ON o.o_custkey = c.c_custkey
