WITH lines AS (
    SELECT l_orderkey, l_suppkey, l_receiptdate > l_commitdate AS late
    FROM wh_lineitem
), sole AS (
    SELECT own.l_suppkey
    FROM lines AS own
    JOIN wh_orders ON o_orderkey = own.l_orderkey
    SEMI JOIN lines AS other ON other.l_orderkey = own.l_orderkey AND other.l_suppkey <> own.l_suppkey
    ANTI JOIN lines AS tardy ON tardy.l_orderkey = own.l_orderkey AND tardy.l_suppkey <> own.l_suppkey AND tardy.late
    WHERE own.late AND o_orderstatus = 'F'
)
SELECT s_suppkey,
       (SELECT count(*) FROM lines WHERE l_suppkey = s_suppkey) AS n_lines,
       (SELECT count(*) FROM lines WHERE l_suppkey = s_suppkey AND late) AS n_late,
       (SELECT count(*) FROM sole WHERE l_suppkey = s_suppkey) AS n_sole_late,
       coalesce(s_comment LIKE '%Customer%Complaints%', false) AS has_complaints
FROM wh_supplier
