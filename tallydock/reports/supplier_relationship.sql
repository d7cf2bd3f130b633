SELECT p.p_brand, p.p_type, p.p_size, count(DISTINCT offer.ps_suppkey) AS supplier_cnt
FROM wh_partsupp AS offer
JOIN wh_part AS p ON p.p_partkey = offer.ps_partkey
LEFT JOIN wh_supplier AS s ON s.s_suppkey = offer.ps_suppkey
WHERE p.p_brand <> 'BR-13' AND NOT starts_with(p.p_type, 'PROMO COATED') AND p.p_size IN (3, 5, 9, 14, 19, 23, 36, 45)
  AND coalesce(s.s_comment, '') NOT LIKE '%Customer%Complaints%'
GROUP BY ALL
ORDER BY 4 DESC, 1, 2, 3
