WITH lines AS (
    SELECT DISTINCT l_orderkey, l_linenumber, l_extendedprice::DECIMAL(24, 2) * (1 - l_discount) * (1 + l_tax) AS charge
    FROM wh_lineitem
)
SELECT o_orderkey,
       CASE WHEN count(l_orderkey) = 0 THEN 'no_lines'
            WHEN o_totalprice IS NULL OR bool_or(charge IS NULL) THEN 'incomplete'
            WHEN abs(o_totalprice - sum(charge)) > 0.01 THEN 'mismatch' END AS finding,
       o_totalprice, sum(charge) AS lines_total, count(l_orderkey) AS n_lines
FROM wh_orders
LEFT JOIN lines ON l_orderkey = o_orderkey
GROUP BY o_orderkey, o_totalprice
HAVING finding IS NOT NULL
