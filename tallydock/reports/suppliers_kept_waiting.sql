WITH lines AS (
    SELECT l_orderkey, l_suppkey, l_receiptdate > l_commitdate AS late
    FROM wh_lineitem
)
SELECT s.s_name, count(*) AS numwait
FROM lines AS own
JOIN wh_orders AS o ON o.o_orderkey = own.l_orderkey
JOIN wh_supplier AS s ON s.s_suppkey = own.l_suppkey
JOIN wh_nation AS n ON n.n_nationkey = s.s_nationkey
SEMI JOIN lines AS other ON other.l_orderkey = own.l_orderkey AND other.l_suppkey <> own.l_suppkey
ANTI JOIN lines AS tardy ON tardy.l_orderkey = own.l_orderkey AND tardy.l_suppkey <> own.l_suppkey AND tardy.late
WHERE own.late AND o.o_orderstatus = 'F' AND n.n_name = 'VELMARA'
GROUP BY ALL
ORDER BY 2 DESC, 1 NULLS LAST
LIMIT 100
