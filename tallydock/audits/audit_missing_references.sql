WITH wanted (child_table, parent_table, key) AS (
    SELECT 'nation', 'region', [n_regionkey] FROM wh_nation
    UNION ALL SELECT 'supplier', 'nation', [s_nationkey] FROM wh_supplier
    UNION ALL SELECT 'customer', 'nation', [c_nationkey] FROM wh_customer
    UNION ALL SELECT 'partsupp', 'part', [ps_partkey] FROM wh_partsupp
    UNION ALL SELECT 'partsupp', 'supplier', [ps_suppkey] FROM wh_partsupp
    UNION ALL SELECT 'orders', 'customer', [o_custkey] FROM wh_orders
    UNION ALL SELECT 'lineitem', 'orders', [l_orderkey] FROM wh_lineitem
    UNION ALL SELECT 'lineitem', 'part', [l_partkey] FROM wh_lineitem
    UNION ALL SELECT 'lineitem', 'supplier', [l_suppkey] FROM wh_lineitem
    UNION ALL SELECT 'lineitem', 'partsupp', [l_partkey, l_suppkey] FROM wh_lineitem
), present (parent_table, key) AS (
    SELECT 'region', [r_regionkey] FROM wh_region
    UNION SELECT 'nation', [n_nationkey] FROM wh_nation
    UNION SELECT 'part', [p_partkey] FROM wh_part
    UNION SELECT 'supplier', [s_suppkey] FROM wh_supplier
    UNION SELECT 'customer', [c_custkey] FROM wh_customer
    UNION SELECT 'orders', [o_orderkey] FROM wh_orders
    UNION SELECT 'partsupp', [ps_partkey, ps_suppkey] FROM wh_partsupp
)
SELECT child_table, parent_table, count(*) AS n_rows,
       count(*) FILTER (present.key IS NULL) AS n_orphan_rows,
       count(DISTINCT wanted.key) FILTER (present.key IS NULL) AS n_missing_keys
FROM wanted
LEFT JOIN present USING (parent_table, key)
GROUP BY ALL
