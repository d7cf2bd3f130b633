WITH calendar AS (
    SELECT l_suppkey, unnest(range(26)) AS number
    FROM (SELECT DISTINCT l_suppkey FROM wh_lineitem WHERE year(l_shipdate) BETWEEN 1992 AND 1997)
), shipped AS (
    SELECT l_suppkey, date_diff('quarter', DATE '1992-01-01', l_shipdate) AS number,
           sum(l_extendedprice * (1 - l_discount)) AS revenue
    FROM wh_lineitem
    GROUP BY ALL
), quarters AS (
    SELECT l_suppkey, number, coalesce(revenue, 0) AS actual FROM calendar LEFT JOIN shipped USING (l_suppkey, number)
), fits AS (
    SELECT l_suppkey, regr_slope(actual, number) AS slope, regr_intercept(actual, number) AS intercept
    FROM quarters
    WHERE number < 24
    GROUP BY ALL
)
SELECT l_suppkey, (DATE '1992-01-01' + to_months(3 * number::INTEGER))::DATE AS quarter_start, slope,
       intercept + slope * number AS forecast, actual
FROM quarters
JOIN fits USING (l_suppkey)
WHERE number >= 24
