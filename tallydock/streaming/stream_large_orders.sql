SELECT l_orderkey, sum(l_quantity) AS sum_qty, count(*) AS n_lines, o_custkey, o_totalprice
FROM (SELECT DISTINCT l_orderkey, l_linenumber, l_quantity FROM wh_lineitem)
LEFT JOIN wh_orders ON o_orderkey = l_orderkey
GROUP BY ALL
HAVING sum_qty > 300
