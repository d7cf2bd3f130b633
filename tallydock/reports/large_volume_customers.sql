SELECT c.c_name, c.c_custkey, o.o_orderkey, o.o_orderdate, o.o_totalprice, sum(l.l_quantity) AS sum_qty
FROM wh_lineitem AS l
JOIN wh_orders AS o ON o.o_orderkey = l.l_orderkey
JOIN wh_customer AS c ON c.c_custkey = o.o_custkey
GROUP BY ALL
HAVING sum_qty > 300
ORDER BY o.o_totalprice DESC NULLS LAST, o.o_orderdate NULLS LAST, o.o_orderkey
LIMIT 100
