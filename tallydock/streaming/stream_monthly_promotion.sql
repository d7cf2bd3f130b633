WITH sales AS (
    SELECT DISTINCT l_orderkey, l_linenumber, l_shipdate, p_type, l_extendedprice * (1 - l_discount) AS net
    FROM wh_lineitem
    JOIN wh_part ON p_partkey = l_partkey
    WHERE l_shipdate IS NOT NULL
)
SELECT date_trunc('month', l_shipdate)::DATE AS ship_month, count(*) AS n_lines, sum(net) AS revenue,
       100 * coalesce(sum(net) FILTER (starts_with(p_type, 'PROMO')), 0) / nullif(revenue, 0) AS promo_percent
FROM sales
GROUP BY 1
