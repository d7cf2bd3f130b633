WITH lines AS (
    SELECT folder, line_text, file_name[:-5] AS table_name, string_split(line_text, '|')[:-2] AS fields,
           nullif(fields[1], '') || CASE table_name WHEN 'lineitem' THEN '|' || nullif(fields[4], '')
                                                    WHEN 'partsupp' THEN '|' || nullif(fields[2], '')
                                                    ELSE '' END AS key_text
    FROM raw_lines
    JOIN raw_files USING (file_id)
    WHERE NOT is_dir
      AND regexp_full_match(file_name, '(region|nation|part|supplier|partsupp|customer|orders|lineitem)\.tbl')
)
SELECT table_name, key_text, count(*) AS n_lines, count(DISTINCT line_text) AS n_versions,
       count(DISTINCT folder) AS n_folders
FROM lines
WHERE key_text IS NOT NULL
GROUP BY ALL
HAVING n_lines > 1
