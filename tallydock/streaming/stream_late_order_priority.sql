SELECT date_trunc('quarter', o_orderdate)::DATE AS quarter_start, o_orderpriority, count(*) AS order_count
FROM wh_orders
SEMI JOIN wh_lineitem ON l_orderkey = o_orderkey AND l_receiptdate > l_commitdate
WHERE o_orderdate IS NOT NULL
GROUP BY ALL
