WITH lines AS (
    SELECT *, 5 * l_quantity * count(l_quantity) OVER product < sum(l_quantity) OVER product AS small
    FROM wh_lineitem
    JOIN wh_part ON p_partkey = l_partkey
    WINDOW product AS (PARTITION BY l_partkey)
)
SELECT p_brand, p_container, count(*) AS n_lines, count(*) FILTER (small) AS n_small,
       sum(l_extendedprice) FILTER (small) / 7 AS avg_yearly
FROM lines
GROUP BY ALL
