SELECT n.n_name, sum(l.l_extendedprice * (1 - l.l_discount)) AS revenue
FROM wh_lineitem AS l
JOIN wh_orders AS o ON o.o_orderkey = l.l_orderkey
JOIN wh_customer AS c ON c.c_custkey = o.o_custkey
JOIN wh_supplier AS s ON s.s_suppkey = l.l_suppkey AND s.s_nationkey = c.c_nationkey
JOIN wh_nation AS n ON n.n_nationkey = s.s_nationkey
JOIN wh_region AS r ON r.r_regionkey = n.n_regionkey
WHERE r.r_name = 'ARVENIA' AND year(o.o_orderdate) = 1996
GROUP BY ALL
ORDER BY revenue DESC NULLS LAST, n.n_name
