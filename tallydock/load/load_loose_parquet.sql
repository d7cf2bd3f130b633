WITH typed AS (
    SELECT l_orderkey, l_partkey, l_suppkey, l_linenumber,
           try_cast(COLUMNS(['l_quantity', 'l_extendedprice', 'l_discount', 'l_tax'])::VARCHAR AS DECIMAL(15, 2)),
           l_returnflag, l_linestatus, l_shipdate::DATE AS l_shipdate
    FROM lineitem
)
SELECT * FROM typed WHERE COLUMNS(*) IS NOT NULL
