WITH best AS (
    SELECT l.l_suppkey, sum(l.l_extendedprice * (1 - l.l_discount)) AS total_revenue
    FROM wh_lineitem AS l
    WHERE l.l_shipdate BETWEEN DATE '1996-01-01' AND DATE '1996-03-31'
    GROUP BY l.l_suppkey
    QUALIFY total_revenue = max(total_revenue) OVER ()
)
SELECT s.s_suppkey, s.s_name, s.s_address, s.s_phone, best.total_revenue
FROM best
JOIN wh_supplier AS s ON s.s_suppkey = best.l_suppkey
ORDER BY 1
