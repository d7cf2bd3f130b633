WITH records (table_name, cells) AS (
    SELECT 'region', list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM wh_region
    UNION ALL SELECT 'nation', list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM wh_nation
    UNION ALL SELECT 'part', list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM wh_part
    UNION ALL SELECT 'supplier', list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM wh_supplier
    UNION ALL SELECT 'partsupp', list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM wh_partsupp
    UNION ALL SELECT 'customer', list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM wh_customer
    UNION ALL SELECT 'orders', list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM wh_orders
    UNION ALL SELECT 'lineitem', list_value(UNPACK(COLUMNS(*)::VARCHAR)) FROM wh_lineitem
), judged AS (
    SELECT *, array_to_string(cells, '') AS content, NOT regexp_matches(content, '[|\r\n]') AS fits
    FROM records
)
SELECT table_name, count(*) FILTER (fits) AS n_written, count(*) FILTER (NOT fits) AS n_set_aside,
       coalesce(sum(strlen(content) + len(cells) + 1) FILTER (fits), 0)::BIGINT AS n_bytes,
       count(*) FILTER (fits AND list_contains(cells, '')) AS n_changed
FROM judged
GROUP BY ALL
