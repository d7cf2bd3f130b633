SELECT s.s_acctbal, s.s_name, n.n_name, p.p_partkey, p.p_mfgr, s.s_address, s.s_phone, s.s_comment
FROM wh_partsupp AS offer
JOIN wh_part AS p ON p.p_partkey = offer.ps_partkey
JOIN wh_supplier AS s ON s.s_suppkey = offer.ps_suppkey
JOIN wh_nation AS n ON n.n_nationkey = s.s_nationkey
JOIN wh_region AS r ON r.r_regionkey = n.n_regionkey
WHERE p.p_size = 5 AND ends_with(p.p_type, 'ZINC') AND r.r_name = 'ARVENIA'
QUALIFY offer.ps_supplycost = min(offer.ps_supplycost) OVER (PARTITION BY p.p_partkey)
ORDER BY s.s_acctbal DESC NULLS LAST, n.n_name, s.s_name NULLS LAST, p.p_partkey, s.s_suppkey
LIMIT 100
