WITH records (table_name, key_text, record) AS (
    SELECT 'region', r_regionkey::VARCHAR, to_json(t) FROM wh_region AS t
    UNION ALL SELECT 'nation', n_nationkey::VARCHAR, to_json(t) FROM wh_nation AS t
    UNION ALL SELECT 'part', p_partkey::VARCHAR, to_json(t) FROM wh_part AS t
    UNION ALL SELECT 'supplier', s_suppkey::VARCHAR, to_json(t) FROM wh_supplier AS t
    UNION ALL SELECT 'partsupp', (ps_partkey || '|' || ps_suppkey)::VARCHAR, to_json(t) FROM wh_partsupp AS t
    UNION ALL SELECT 'customer', c_custkey::VARCHAR, to_json(t) FROM wh_customer AS t
    UNION ALL SELECT 'orders', o_orderkey::VARCHAR, to_json(t) FROM wh_orders AS t
    UNION ALL SELECT 'lineitem', (l_orderkey || '|' || l_linenumber)::VARCHAR, to_json(t) FROM wh_lineitem AS t
), cells AS (
    SELECT table_name, key_text, row_number() OVER () AS row_id, unnest(json_keys(record)) AS column_name,
           unnest(record ->> '$.*') AS cell, generate_subscripts(json_keys(record), 1) AS place
    FROM records
), declared (width, names) AS (
    VALUES (1, ['o_orderstatus', 'l_returnflag', 'l_linestatus']),
           (10, ['p_brand', 'p_container', 'c_mktsegment', 'l_shipmode']),
           (15, ['s_phone', 'c_phone', 'o_orderpriority', 'o_clerk']),
           (23, ['p_comment']),
           (25, ['r_name', 'n_name', 's_name', 'c_name', 'p_mfgr', 'p_type', 'l_shipinstruct']),
           (40, ['s_address', 'c_address']),
           (44, ['l_comment']), (55, ['p_name']), (79, ['o_comment']), (101, ['s_comment']), (117, ['c_comment']),
           (152, ['r_comment', 'n_comment']), (199, ['ps_comment'])
)
SELECT table_name, key_text, column_name, CASE WHEN cell IS NULL THEN 'null' ELSE 'too_long' END AS fault
FROM cells
LEFT JOIN (SELECT width, unnest(names) AS column_name FROM declared) USING (column_name)
WHERE length(cell) > width OR cell IS NULL AND column_name NOT IN ('r_comment', 'n_comment')
QUALIFY place = min(place) OVER (PARTITION BY row_id)
