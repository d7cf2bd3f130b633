WITH delays AS (
    SELECT l_shipmode, o_orderpriority, count(*) AS n_lines,
           list_sort(list((l_receiptdate - l_commitdate)::INTEGER)) AS days
    FROM wh_lineitem
    JOIN wh_orders ON o_orderkey = l_orderkey
    WHERE l_receiptdate IS NOT NULL AND l_commitdate IS NOT NULL
    GROUP BY ALL
)
SELECT l_shipmode, o_orderpriority, n_lines, days[(50 * n_lines + 99) // 100] AS delay_p50,
       days[(90 * n_lines + 99) // 100] AS delay_p90, days[(99 * n_lines + 99) // 100] AS delay_p99
FROM delays
