SELECT seller.n_name AS supp_nation, buyer.n_name AS cust_nation, year(l.l_shipdate)::INTEGER AS l_year,
       sum(l.l_extendedprice * (1 - l.l_discount)) AS revenue
FROM wh_lineitem AS l
JOIN wh_supplier AS s ON s.s_suppkey = l.l_suppkey
JOIN wh_nation AS seller ON seller.n_nationkey = s.s_nationkey
JOIN wh_orders AS o ON o.o_orderkey = l.l_orderkey
JOIN wh_customer AS c ON c.c_custkey = o.o_custkey
JOIN wh_nation AS buyer ON buyer.n_nationkey = c.c_nationkey
WHERE year(l.l_shipdate) IN (1995, 1996) AND list_sort([seller.n_name, buyer.n_name]) = ['QUORRIN', 'VELMARA']
GROUP BY ALL
ORDER BY 1, 2, 3
