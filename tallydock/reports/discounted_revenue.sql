WITH band (brand, containers, lowest, largest_size) AS (
    VALUES ('BR-11', ['SM CASE', 'SM BOX', 'SM PACK', 'SM PKG'], 1, 5),
           ('BR-12', ['MED BAG', 'MED BOX', 'MED PKG', 'MED PACK'], 10, 10),
           ('BR-13', ['LG CASE', 'LG BOX', 'LG PACK', 'LG PKG'], 20, 15)
)
SELECT sum(l.l_extendedprice * (1 - l.l_discount)) AS revenue
FROM wh_lineitem AS l
JOIN wh_part AS p ON p.p_partkey = l.l_partkey
JOIN band ON band.brand = p.p_brand
WHERE l.l_shipmode IN ('AIR', 'AIR REG') AND l.l_shipinstruct = 'DELIVER IN PERSON'
  AND list_contains(band.containers, p.p_container) AND p.p_size BETWEEN 1 AND band.largest_size
  AND l.l_quantity BETWEEN band.lowest AND band.lowest + 10
