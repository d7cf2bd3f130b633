WITH layouts (file_name, width) AS (
    VALUES ('region.tbl', 3), ('nation.tbl', 4), ('partsupp.tbl', 5), ('supplier.tbl', 7), ('customer.tbl', 8),
           ('part.tbl', 9), ('orders.tbl', 9), ('lineitem.tbl', 16)
)
SELECT file_id, line_seq, array_to_string([
           CASE WHEN regexp_matches(field, '[,"]') THEN '"' || replace(field, '"', '""') || '"' ELSE field END
           FOR field IN string_split(line_text, '|')[:-2]
       ], ',') AS csv_line
FROM raw_lines
JOIN raw_files USING (file_id)
JOIN layouts USING (file_name)
WHERE NOT is_dir AND ends_with(line_text, '|') AND len(string_split(line_text, '|')) = width + 1
