SELECT DISTINCT l_orderkey, l_linenumber, year(l_shipdate)::INTEGER AS ship_year, o_orderdate, c_mktsegment,
       buyer.n_name AS cust_nation, buyer_region.r_name AS cust_region,
       seller.n_name AS supp_nation, seller_region.r_name AS supp_region, p_brand, p_type,
       (l_extendedprice * (1 - l_discount))::DECIMAL(38, 4) AS revenue, revenue - l_quantity * ps_supplycost AS profit
FROM wh_lineitem
LEFT JOIN wh_orders ON o_orderkey = l_orderkey
LEFT JOIN wh_customer ON c_custkey = o_custkey
LEFT JOIN wh_nation AS buyer ON buyer.n_nationkey = c_nationkey
LEFT JOIN wh_region AS buyer_region ON buyer_region.r_regionkey = buyer.n_regionkey
LEFT JOIN wh_supplier ON s_suppkey = l_suppkey
LEFT JOIN wh_nation AS seller ON seller.n_nationkey = s_nationkey
LEFT JOIN wh_region AS seller_region ON seller_region.r_regionkey = seller.n_regionkey
LEFT JOIN wh_part ON p_partkey = l_partkey
LEFT JOIN wh_partsupp ON ps_partkey = l_partkey AND ps_suppkey = l_suppkey
