WITH trade AS (
    SELECT year(o_orderdate)::INTEGER AS o_year, buyer.n_name AS cust_nation, seller.n_name AS supp_nation,
           sum(l_extendedprice * (1 - l_discount)) AS revenue
    FROM wh_lineitem
    JOIN wh_orders ON o_orderkey = l_orderkey
    JOIN wh_customer ON c_custkey = o_custkey
    JOIN wh_nation AS buyer ON buyer.n_nationkey = c_nationkey
    JOIN wh_supplier ON s_suppkey = l_suppkey
    JOIN wh_nation AS seller ON seller.n_nationkey = s_nationkey
    WHERE o_orderdate IS NOT NULL
    GROUP BY ALL
)
SELECT *, revenue / nullif(sum(revenue) OVER (PARTITION BY o_year, cust_nation), 0) AS mkt_share
FROM trade
