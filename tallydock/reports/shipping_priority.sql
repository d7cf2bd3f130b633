SELECT l.l_orderkey, sum(l.l_extendedprice * (1 - l.l_discount)) AS revenue, o.o_orderdate, o.o_shippriority
FROM wh_lineitem AS l
JOIN wh_orders AS o ON o.o_orderkey = l.l_orderkey
JOIN wh_customer AS c ON c.c_custkey = o.o_custkey
WHERE c.c_mktsegment = 'MARINE' AND o.o_orderdate < DATE '1996-03-15' AND l.l_shipdate > DATE '1996-03-15'
GROUP BY ALL
ORDER BY revenue DESC NULLS LAST, o.o_orderdate, l.l_orderkey
LIMIT 10
