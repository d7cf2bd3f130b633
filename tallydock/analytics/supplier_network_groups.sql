WITH RECURSIVE offers AS (
    SELECT DISTINCT ps_partkey, s_suppkey
    FROM wh_partsupp
    JOIN wh_supplier ON s_suppkey = ps_suppkey
), reach (s_suppkey, origin) AS (
    SELECT s_suppkey, s_suppkey FROM wh_supplier
    UNION
    SELECT there.s_suppkey, reach.origin
    FROM reach
    JOIN offers AS here USING (s_suppkey)
    JOIN offers AS there USING (ps_partkey)
    WHERE reach.origin < there.s_suppkey
), members AS (
    SELECT s_suppkey, min(origin) AS group_key FROM reach GROUP BY ALL
), sizes AS (
    SELECT group_key, count(DISTINCT s_suppkey) AS n_suppliers, count(DISTINCT ps_partkey) AS n_products
    FROM members
    LEFT JOIN offers USING (s_suppkey)
    GROUP BY ALL
)
SELECT * FROM members JOIN sizes USING (group_key)
