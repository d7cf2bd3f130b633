SELECT c.c_custkey, c.c_name, sum(l.l_extendedprice * (1 - l.l_discount)) AS revenue,
       c.c_acctbal, n.n_name, c.c_address, c.c_phone, c.c_comment
FROM wh_lineitem AS l
JOIN wh_orders AS o ON o.o_orderkey = l.l_orderkey
JOIN wh_customer AS c ON c.c_custkey = o.o_custkey
JOIN wh_nation AS n ON n.n_nationkey = c.c_nationkey
WHERE l.l_returnflag = 'R' AND o.o_orderdate BETWEEN DATE '1996-10-01' AND DATE '1996-12-31'
GROUP BY ALL
ORDER BY revenue DESC NULLS LAST, c.c_custkey
LIMIT 20
