SELECT table_name, date_trunc('quarter', day)::DATE AS quarter_start, count(*) AS n_rows
FROM (
    SELECT 'orders' AS table_name, o_orderdate AS day FROM wh_orders
    UNION ALL
    SELECT 'lineitem', l_shipdate FROM wh_lineitem
)
GROUP BY ALL
