SELECT l.l_shipmode,
       count(*) FILTER (o.o_orderpriority IN ('1-URGENT', '2-HIGH')) AS high_line_count,
       count(*) FILTER (o.o_orderpriority NOT IN ('1-URGENT', '2-HIGH')) AS low_line_count
FROM wh_lineitem AS l
JOIN wh_orders AS o ON o.o_orderkey = l.l_orderkey
WHERE l.l_shipmode IN ('MAIL', 'SHIP') AND year(l.l_receiptdate) = 1996
  AND l.l_shipdate < l.l_commitdate AND l.l_commitdate < l.l_receiptdate
GROUP BY ALL
ORDER BY 1
