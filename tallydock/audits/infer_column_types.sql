WITH lines AS (
    SELECT folder, file_name, string_split(line_text, '|') AS pieces,
           first(len(pieces) - 1) OVER (PARTITION BY file_id ORDER BY line_seq) AS width
    FROM raw_lines
    JOIN raw_files USING (file_id)
    WHERE NOT is_dir AND ends_with(file_name, '.tbl')
), fields AS (
    SELECT folder, file_name, "position",
           CASE WHEN len(pieces) = width + 1 AND pieces[-1] = '' THEN pieces["position" + 1] END AS field
    FROM (SELECT *, unnest(range(width))::INTEGER AS "position" FROM lines)
), fits AS (
    SELECT folder, file_name, "position",
           count(*) FILTER (field <> '') AS n_values,
           count(*) FILTER (field = '') AS n_empty,
           count(*) FILTER (regexp_full_match(field, '-?\d{1,18}')) AS n_integer,
           count(*) FILTER (regexp_full_match(field, '-?\d{1,18}(\.\d+)?')) AS n_decimal,
           count(*) FILTER (regexp_full_match(field, '\d{4}-\d\d-\d\d') AND year(try_cast(field AS DATE)) > 0) AS n_date
    FROM fields
    GROUP BY ALL
)
SELECT folder, file_name, "position",
       CASE WHEN n_values = 0 THEN 'text'
            WHEN n_integer >= 0.9 * n_values THEN 'integer'
            WHEN n_decimal >= 0.9 * n_values THEN 'decimal'
            WHEN n_date >= 0.9 * n_values THEN 'date'
            ELSE 'text' END AS inferred_type,
       n_values, n_empty,
       n_values - CASE inferred_type WHEN 'integer' THEN n_integer WHEN 'decimal' THEN n_decimal
                                     WHEN 'date' THEN n_date ELSE n_values END AS n_misfits
FROM fits
