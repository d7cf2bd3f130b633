WITH settled AS (
    SELECT *, l_extendedprice::DECIMAL(24, 2) * (1 - l_discount) AS net
    FROM wh_lineitem
    WHERE l_shipdate <= DATE '1998-09-02'
)
SELECT l_returnflag, l_linestatus,
       sum(l_quantity) AS sum_qty, sum(l_extendedprice) AS sum_base_price,
       sum(net) AS sum_disc_price, sum(net * (1 + l_tax)) AS sum_charge,
       avg(l_quantity) AS avg_qty, avg(l_extendedprice) AS avg_price, avg(l_discount) AS avg_disc,
       count(*) AS count_order
FROM settled
GROUP BY ALL
ORDER BY 1 NULLS LAST, 2 NULLS LAST
