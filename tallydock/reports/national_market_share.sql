WITH purchases AS (
    SELECT year(o.o_orderdate)::INTEGER AS o_year, seller.n_name, l.l_extendedprice * (1 - l.l_discount) AS net
    FROM wh_lineitem AS l
    JOIN wh_part AS p ON p.p_partkey = l.l_partkey
    JOIN wh_supplier AS s ON s.s_suppkey = l.l_suppkey
    JOIN wh_nation AS seller ON seller.n_nationkey = s.s_nationkey
    JOIN wh_orders AS o ON o.o_orderkey = l.l_orderkey
    JOIN wh_customer AS c ON c.c_custkey = o.o_custkey
    JOIN wh_nation AS buyer ON buyer.n_nationkey = c.c_nationkey
    JOIN wh_region AS r ON r.r_regionkey = buyer.n_regionkey
    WHERE p.p_type = 'BASIC COATED ZINC' AND r.r_name = 'ARVENIA'
)
SELECT o_year, coalesce(sum(net) FILTER (n_name = 'VELMARA'), 0) / nullif(sum(net), 0) AS mkt_share
FROM purchases
WHERE o_year IN (1995, 1996)
GROUP BY ALL
ORDER BY 1
