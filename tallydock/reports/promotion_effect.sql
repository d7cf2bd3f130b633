WITH sales AS (
    SELECT starts_with(p.p_type, 'PROMO') AS promotional, l.l_extendedprice * (1 - l.l_discount) AS net
    FROM wh_lineitem AS l
    JOIN wh_part AS p ON p.p_partkey = l.l_partkey
    WHERE l.l_shipdate BETWEEN DATE '1996-09-01' AND DATE '1996-09-30'
)
SELECT 100 * coalesce(sum(net) FILTER (promotional), 0) / nullif(sum(net), 0) AS promo_revenue
FROM sales
