WITH records (table_name, cells) AS (
    SELECT 'region', list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM wh_region
    UNION ALL SELECT 'nation', list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM wh_nation
    UNION ALL SELECT 'part', list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM wh_part
    UNION ALL SELECT 'supplier', list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM wh_supplier
    UNION ALL SELECT 'partsupp', list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM wh_partsupp
    UNION ALL SELECT 'customer', list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM wh_customer
    UNION ALL SELECT 'orders', list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM wh_orders
    UNION ALL SELECT 'lineitem', list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM wh_lineitem
)
SELECT table_name, array_to_string([
           CASE WHEN cell = '' OR regexp_matches(cell, '[,"\r\n]') THEN '"' || replace(cell, '"', '""') || '"'
                ELSE coalesce(cell, '') END
           FOR cell IN cells
       ], ',') AS csv_record
FROM records
