SELECT o.o_orderpriority, count(*) AS order_count
FROM wh_orders AS o
SEMI JOIN wh_lineitem AS l ON l.l_orderkey = o.o_orderkey AND l.l_receiptdate > l.l_commitdate
WHERE o.o_orderdate BETWEEN DATE '1996-07-01' AND DATE '1996-09-30'
GROUP BY ALL
ORDER BY 1 NULLS LAST
