WITH small AS (
    SELECT l.l_extendedprice
    FROM wh_lineitem AS l
    JOIN wh_part AS p ON p.p_partkey = l.l_partkey
    WHERE p.p_brand = 'BR-12' AND p.p_container = 'MED BOX'
    WINDOW product AS (PARTITION BY l.l_partkey)
    QUALIFY 5 * l.l_quantity * count(l.l_quantity) OVER product < sum(l.l_quantity) OVER product
)
SELECT sum(l_extendedprice) / 7 AS avg_yearly
FROM small
