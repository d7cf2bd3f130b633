SELECT n.n_name AS nation, year(o.o_orderdate)::INTEGER AS o_year,
       sum(l.l_extendedprice * (1 - l.l_discount) - offer.ps_supplycost * l.l_quantity) AS sum_profit
FROM wh_lineitem AS l
JOIN wh_part AS p ON p.p_partkey = l.l_partkey
JOIN wh_partsupp AS offer ON offer.ps_partkey = l.l_partkey AND offer.ps_suppkey = l.l_suppkey
JOIN wh_orders AS o ON o.o_orderkey = l.l_orderkey
JOIN wh_supplier AS s ON s.s_suppkey = l.l_suppkey
JOIN wh_nation AS n ON n.n_nationkey = s.s_nationkey
WHERE contains(p.p_name, 'amber')
GROUP BY ALL
ORDER BY 1, 2 DESC NULLS LAST
