WITH stock AS (
    SELECT offer.ps_partkey, sum(offer.ps_supplycost * offer.ps_availqty) AS value
    FROM wh_partsupp AS offer
    JOIN wh_supplier AS s ON s.s_suppkey = offer.ps_suppkey
    JOIN wh_nation AS n ON n.n_nationkey = s.s_nationkey
    WHERE n.n_name = 'VELMARA'
    GROUP BY ALL
)
SELECT *
FROM stock
QUALIFY value * (SELECT count(*) FROM wh_supplier) > sum(value) OVER ()
ORDER BY value DESC, ps_partkey
