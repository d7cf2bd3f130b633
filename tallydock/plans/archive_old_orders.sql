SELECT CASE WHEN o_orderdate < DATE '1994-02-15' THEN 'archive' ELSE 'live' END AS store,
       year(o_orderdate)::INTEGER AS o_year,
       count(o_orderkey) AS n_orders, count(l_orderkey) AS n_lines,
       sum(o_totalprice) AS total_price, sum(l_extendedprice * (1 - l_discount)) AS revenue
FROM (
    SELECT o_orderkey, o_orderdate, o_totalprice FROM wh_orders
    UNION ALL BY NAME
    SELECT l_orderkey, o_orderdate, l_extendedprice, l_discount
    FROM wh_lineitem LEFT JOIN wh_orders ON o_orderkey = l_orderkey
)
GROUP BY ALL
