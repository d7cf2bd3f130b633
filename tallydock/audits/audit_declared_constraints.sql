WITH cells AS (
    SELECT 'region' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM wh_region)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'nation', * FROM (SELECT COLUMNS(*)::VARCHAR FROM wh_nation)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'part', * FROM (SELECT COLUMNS(*)::VARCHAR FROM wh_part)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'supplier', * FROM (SELECT COLUMNS(*)::VARCHAR FROM wh_supplier)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'partsupp', * FROM (SELECT COLUMNS(*)::VARCHAR FROM wh_partsupp)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'customer', * FROM (SELECT COLUMNS(*)::VARCHAR FROM wh_customer)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'orders', * FROM (SELECT COLUMNS(*)::VARCHAR FROM wh_orders)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'lineitem', * FROM (SELECT COLUMNS(*)::VARCHAR FROM wh_lineitem)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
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
SELECT table_name, column_name, count(*) AS n_rows, count(*) - count(cell) AS n_null,
       CASE WHEN width IS NOT NULL THEN count(*) FILTER (length(cell) > width) END AS n_too_long,
       coalesce(n_too_long, 0) = 0 AND (n_null = 0 OR column_name IN ('r_comment', 'n_comment')) AS passes
FROM cells
LEFT JOIN (SELECT width, unnest(names) AS column_name FROM declared) USING (column_name)
GROUP BY table_name, column_name, width
