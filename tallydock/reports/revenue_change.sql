SELECT sum(l_extendedprice * l_discount) AS revenue
FROM wh_lineitem
WHERE year(l_shipdate) = 1996 AND abs(l_discount - 0.06) <= 0.01 AND l_quantity < 24
