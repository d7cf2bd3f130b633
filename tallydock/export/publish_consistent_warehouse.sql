WITH loadable_region AS (
    SELECT DISTINCT * FROM wh_region
    WHERE COLUMNS(* EXCLUDE r_comment) IS NOT NULL AND length(r_name) <= 25
      AND coalesce(length(r_comment), 0) <= 152
), sound_region AS (
    FROM loadable_region
), loadable_nation AS (
    SELECT DISTINCT * FROM wh_nation
    WHERE COLUMNS(* EXCLUDE n_comment) IS NOT NULL AND length(n_name) <= 25
      AND coalesce(length(n_comment), 0) <= 152
), sound_nation AS (
    FROM loadable_nation
    WHERE n_regionkey IN (SELECT r_regionkey FROM sound_region)
), loadable_part AS (
    SELECT DISTINCT * FROM wh_part
    WHERE COLUMNS(*) IS NOT NULL AND length(p_name) <= 55 AND length(p_mfgr) <= 25 AND length(p_brand) <= 10
      AND length(p_type) <= 25 AND length(p_container) <= 10 AND length(p_comment) <= 23
), sound_part AS (
    FROM loadable_part
), loadable_supplier AS (
    SELECT DISTINCT * FROM wh_supplier
    WHERE COLUMNS(*) IS NOT NULL AND length(s_name) <= 25 AND length(s_address) <= 40 AND length(s_phone) <= 15
      AND length(s_comment) <= 101
), sound_supplier AS (
    FROM loadable_supplier
    WHERE s_nationkey IN (SELECT n_nationkey FROM sound_nation)
), loadable_partsupp AS (
    SELECT DISTINCT * FROM wh_partsupp
    WHERE COLUMNS(*) IS NOT NULL AND length(ps_comment) <= 199
), sound_partsupp AS (
    FROM loadable_partsupp
    WHERE ps_partkey IN (SELECT p_partkey FROM sound_part)
      AND ps_suppkey IN (SELECT s_suppkey FROM sound_supplier)
), loadable_customer AS (
    SELECT DISTINCT * FROM wh_customer
    WHERE COLUMNS(*) IS NOT NULL AND length(c_name) <= 25 AND length(c_address) <= 40 AND length(c_phone) <= 15
      AND length(c_mktsegment) <= 10 AND length(c_comment) <= 117
), sound_customer AS (
    FROM loadable_customer
    WHERE c_nationkey IN (SELECT n_nationkey FROM sound_nation)
), loadable_orders AS (
    SELECT DISTINCT * FROM wh_orders
    WHERE COLUMNS(*) IS NOT NULL AND length(o_orderstatus) <= 1 AND length(o_orderpriority) <= 15
      AND length(o_clerk) <= 15 AND length(o_comment) <= 79
), sound_orders AS (
    FROM loadable_orders
    WHERE o_custkey IN (SELECT c_custkey FROM sound_customer)
), loadable_lineitem AS (
    SELECT DISTINCT * FROM wh_lineitem
    WHERE COLUMNS(*) IS NOT NULL AND length(l_returnflag) <= 1 AND length(l_linestatus) <= 1
      AND length(l_shipinstruct) <= 25 AND length(l_shipmode) <= 10 AND length(l_comment) <= 44
), sound_lineitem AS (
    FROM loadable_lineitem
    WHERE l_orderkey IN (SELECT o_orderkey FROM sound_orders)
      AND l_partkey IN (SELECT p_partkey FROM sound_part)
      AND l_suppkey IN (SELECT s_suppkey FROM sound_supplier)
      AND [l_partkey, l_suppkey] IN (SELECT [ps_partkey, ps_suppkey] FROM sound_partsupp)
), counts (table_name, n_rows, n_distinct, n_loadable, n_published, key_total) AS (
    SELECT 'region', (SELECT count(*) FROM wh_region), (SELECT count(DISTINCT t) FROM wh_region t),
           (SELECT count(*) FROM loadable_region), count(*), sum(r_regionkey) FROM sound_region
    UNION ALL
    SELECT 'nation', (SELECT count(*) FROM wh_nation), (SELECT count(DISTINCT t) FROM wh_nation t),
           (SELECT count(*) FROM loadable_nation), count(*), sum(n_nationkey) FROM sound_nation
    UNION ALL
    SELECT 'part', (SELECT count(*) FROM wh_part), (SELECT count(DISTINCT t) FROM wh_part t),
           (SELECT count(*) FROM loadable_part), count(*), sum(p_partkey) FROM sound_part
    UNION ALL
    SELECT 'supplier', (SELECT count(*) FROM wh_supplier), (SELECT count(DISTINCT t) FROM wh_supplier t),
           (SELECT count(*) FROM loadable_supplier), count(*), sum(s_suppkey) FROM sound_supplier
    UNION ALL
    SELECT 'partsupp', (SELECT count(*) FROM wh_partsupp), (SELECT count(DISTINCT t) FROM wh_partsupp t),
           (SELECT count(*) FROM loadable_partsupp), count(*), sum(ps_partkey) FROM sound_partsupp
    UNION ALL
    SELECT 'customer', (SELECT count(*) FROM wh_customer), (SELECT count(DISTINCT t) FROM wh_customer t),
           (SELECT count(*) FROM loadable_customer), count(*), sum(c_custkey) FROM sound_customer
    UNION ALL
    SELECT 'orders', (SELECT count(*) FROM wh_orders), (SELECT count(DISTINCT t) FROM wh_orders t),
           (SELECT count(*) FROM loadable_orders), count(*), sum(o_orderkey) FROM sound_orders
    UNION ALL
    SELECT 'lineitem', (SELECT count(*) FROM wh_lineitem), (SELECT count(DISTINCT t) FROM wh_lineitem t),
           (SELECT count(*) FROM loadable_lineitem), count(*), sum(l_orderkey) FROM sound_lineitem
)
SELECT table_name, n_rows - n_distinct AS n_repeated, n_distinct - n_loadable AS n_unloadable,
       n_loadable - n_published AS n_orphaned, n_published, coalesce(key_total, 0)::DECIMAL(38, 0) AS key_total
FROM counts
