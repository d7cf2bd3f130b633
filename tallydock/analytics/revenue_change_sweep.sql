WITH years AS (SELECT unnest(range(1992, 1999))::INTEGER AS ship_year),
     rates AS (SELECT *, (unnest(range(2, 10)) * 0.01)::DECIMAL(15, 2) AS discount FROM years),
     grid AS (SELECT *, unnest([12, 24, 36]) AS quantity_limit FROM rates)
SELECT ship_year, discount, quantity_limit, count(l_shipdate) AS n_lines, sum(l_extendedprice * l_discount) AS revenue
FROM grid
LEFT JOIN wh_lineitem
       ON year(l_shipdate) = ship_year AND l_discount BETWEEN discount - 0.01 AND discount + 0.01
      AND l_quantity < quantity_limit
GROUP BY ALL
