WITH lines AS (
    SELECT *, string_split(line_text, '|') AS f
    FROM raw_lines
    JOIN raw_files USING (file_id)
    WHERE NOT is_dir AND file_name = 'orders.tbl' AND (folder = 'full' OR starts_with(folder, 'delta_'))
      AND regexp_full_match(
          line_text, '-?\d+\|-?\d+\|[^|]+\|-?\d{1,13}(\.\d\d?)?\|\d{4}-\d\d-\d\d\|[^|]+\|[^|]+\|-?\d+\|[^|]+\|')
)
SELECT try_cast(f[1] AS BIGINT) AS o_orderkey, try_cast(f[2] AS BIGINT) AS o_custkey, f[3] AS o_orderstatus,
       try_cast(f[4] AS DECIMAL(15, 2)) AS o_totalprice, try_cast(f[5] AS DATE) AS o_orderdate, f[6] AS o_orderpriority,
       f[7] AS o_clerk, try_cast(f[8] AS INTEGER) AS o_shippriority, f[9] AS o_comment, folder AS source_folder
FROM lines
WHERE o_orderkey IS NOT NULL AND o_custkey IS NOT NULL AND year(o_orderdate) > 0 AND o_shippriority IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY modified_at DESC, file_id DESC, line_seq DESC) = 1
