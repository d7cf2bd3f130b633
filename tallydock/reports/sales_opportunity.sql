WITH wealthy AS (
    SELECT c_custkey, left(c_phone, 2) AS cntrycode, c_acctbal
    FROM wh_customer
    WHERE cntrycode IN ('10', '11', '13', '17', '18', '23', '29')
    QUALIFY c_acctbal * count(*) FILTER (c_acctbal > 0) OVER () > sum(c_acctbal) FILTER (c_acctbal > 0) OVER ()
)
SELECT cntrycode, count(*) AS numcust, sum(c_acctbal) AS totacctbal
FROM wealthy
ANTI JOIN wh_orders ON o_custkey = c_custkey
GROUP BY ALL
ORDER BY 1
