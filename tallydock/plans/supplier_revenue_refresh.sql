WITH totals AS (
    SELECT l_suppkey AS supplier_no, date_trunc('quarter', l_shipdate)::DATE AS quarter_start,
           sum(l_extendedprice * (1 - l_discount)) AS total_revenue, count(*) AS n_lines
    FROM wh_lineitem
    WHERE l_shipdate IS NOT NULL
    GROUP BY ALL
)
SELECT *, coalesce(total_revenue = max(total_revenue) OVER (PARTITION BY quarter_start), false) AS is_top
FROM totals
