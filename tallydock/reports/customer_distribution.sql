WITH tallies AS (
    SELECT (
        SELECT count(*)
        FROM wh_orders AS o
        WHERE o.o_custkey = c.c_custkey AND o.o_comment NOT LIKE '%special%requests%'
    ) AS c_count
    FROM wh_customer AS c
)
SELECT c_count, count(*) AS custdist
FROM tallies
GROUP BY ALL
ORDER BY 2 DESC, 1 DESC
