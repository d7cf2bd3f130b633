WITH offers AS (
    SELECT DISTINCT ps_partkey, r_name, s_suppkey, s_acctbal, ps_supplycost,
           min(ps_supplycost) OVER (PARTITION BY ps_partkey, r_name) AS min_cost
    FROM wh_partsupp
    JOIN wh_supplier ON s_suppkey = ps_suppkey
    JOIN wh_nation ON n_nationkey = s_nationkey
    JOIN wh_region ON r_regionkey = n_regionkey
    WHERE ps_supplycost IS NOT NULL
)
SELECT ps_partkey, r_name, min_cost, count(*) AS n_suppliers, count(*) FILTER (ps_supplycost = min_cost) AS n_cheapest,
       first(s_suppkey ORDER BY ps_supplycost, s_acctbal DESC NULLS LAST, s_suppkey) AS best_suppkey
FROM offers
GROUP BY ALL
