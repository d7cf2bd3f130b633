WITH shipped AS (
    SELECT l_partkey, l_suppkey, sum(l_quantity) AS units
    FROM wh_lineitem
    WHERE year(l_shipdate) = 1996
    GROUP BY ALL
), excess AS (
    SELECT offer.ps_suppkey
    FROM wh_partsupp AS offer
    JOIN wh_part AS p ON p.p_partkey = offer.ps_partkey
    JOIN shipped ON shipped.l_partkey = offer.ps_partkey AND shipped.l_suppkey = offer.ps_suppkey
    WHERE starts_with(p.p_name, 'amber') AND offer.ps_availqty > 0.5 * shipped.units
)
SELECT s.s_name, s.s_address
FROM wh_supplier AS s
JOIN wh_nation AS n ON n.n_nationkey = s.s_nationkey
SEMI JOIN excess ON excess.ps_suppkey = s.s_suppkey
WHERE n.n_name = 'VELMARA'
ORDER BY 1 NULLS LAST, 2 NULLS LAST
