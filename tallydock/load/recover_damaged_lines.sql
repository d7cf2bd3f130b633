WITH layouts (file_name, width) AS (
    VALUES ('region.tbl', 3), ('nation.tbl', 4), ('part.tbl', 9), ('supplier.tbl', 7), ('partsupp.tbl', 5),
           ('customer.tbl', 8), ('orders.tbl', 9), ('lineitem.tbl', 16)
), lines AS (
    SELECT folder, file_name, line_seq, width, NOT ends_with(line_text, '|') AS is_open,
           string_split(CASE WHEN is_open THEN line_text ELSE line_text[:-2] END, '|') AS fields
    FROM raw_lines JOIN raw_files USING (file_id) JOIN layouts USING (file_name)
    WHERE NOT is_dir AND line_text <> ''
), records AS (
    SELECT *, unnest(generate_series(1, len(fields) // width))::INTEGER AS record_no
    FROM lines
    WHERE len(fields) % width = 0 AND (is_open OR len(fields) > width)
)
SELECT folder, file_name, line_seq, record_no,
       CASE WHEN is_open AND record_no * width = len(fields) THEN 'closed' ELSE 'unglued' END AS repair,
       array_to_string(fields[(record_no - 1) * width + 1:record_no * width], '|') || '|' AS line_text
FROM records
